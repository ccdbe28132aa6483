"""All personal data in this file is synthetic."""

import ipaddress
import re
from datetime import datetime

import pyarrow as pa
import pytest

from tests.llm.corpus import write_data_folder, make_documents, count_rows
from wardlight.llm import queries
from wardlight.llm.feistel import FeistelCipher
from wardlight.llm.pseudonyms import (
    iban_remainder,
    luhn_remainder,
    replace_personal_data,
)

KEY = "test key"
VALUES = {
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "219-09-9999": "ssn",
    "+1 (017) 555-0142": "phone",
    "+44 20 7946 0958": "phone",
    "203.0.113.57": "ip",
    "Ann.Lee7@mail.example.com": "email",
    "1984-02-29": "date",
    "29.02.1984": "date",
}


def pseudonymize_text(text: str, key: str = KEY) -> dict:
    return replace_personal_data(FeistelCipher(key.encode()), pa.array([text]))[
        0
    ].as_py()


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_permutes_any_range(size):
    permuted = [
        FeistelCipher(b"key").permute(value, size, "tweak") for value in range(size)
    ]

    assert sorted(permuted) == list(range(size))


@pytest.mark.parametrize("value", VALUES)
def test_pseudonym_depends_on_key_and_preserves_format(value):
    result = pseudonymize_text(f"é ({value}).")
    pseudonym = result["text"][3:-2]

    assert result["spans"] == [
        {"kind": VALUES[value], "start": 3, "end": 3 + len(value)}
    ]
    assert shape(pseudonym) == shape(value)
    assert len({value, pseudonym, pseudonymize_text(value, "another key")["text"]}) == 3


def test_pseudonyms_preserve_checksums_and_validity():
    assert luhn_remainder(pseudonymize_text("4111-1111-1111-1111")["text"]) == 0
    assert luhn_remainder(pseudonymize_text("4111111111111112")["text"]) == 1
    assert iban_remainder(pseudonymize_text("GB82WEST12345698765432")["text"]) == 1
    assert ipaddress.IPv4Address(pseudonymize_text("255.10.0.199")["text"])


def test_pseudonyms_are_consistent_across_formats():
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "2/29/1984": "%m/%d/%Y",
        "29/02/1984": "%d/%m/%Y",
        "29 February 1984": "%d %B %Y",
        "February 29, 1984": "%B %d, %Y",
    }
    dates = {
        datetime.strptime(pseudonymize_text(text)["text"], fmt)
        for text, fmt in date_formats.items()
    }
    phones = [
        pseudonymize_text(text)["text"]
        for text in ("+1 (212) 555-0142", "212.555.0142")
    ]

    assert len(dates) == 1
    assert len({re.sub(r"\D", "", phone)[-10:] for phone in phones}) == 1


def test_adjacent_values_are_replaced_independently():
    values = [
        "+1 (826) 555-0181",
        "190.137.223.204",
        "7536784127813050",
        "a.1@example.com",
    ]

    assert pseudonymize_text(" ".join(values))["text"] == " ".join(
        pseudonymize_text(value)["text"] for value in values
    )


@pytest.mark.parametrize(
    "text",
    [
        "1983-02-29",
        "999.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "1700000000001",
        "a4111111111111111",
    ],
)
def test_invalid_values_are_not_replaced(text):
    assert pseudonymize_text(text) == {"text": None, "spans": []}


def test_pseudonyms_are_consistent_across_edge_case_rows(spark, tmp_path):
    session = spark.newSession()
    filler = "word " * 400_000
    value = "203.0.113.57"
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, KEY)
    rows = [
        (1, value),
        (1, value),
        (None, filler + value),
        (2, None),
        (3, ""),
        (4, "Version 2.0."),
    ]
    pseudonym = pseudonymize_text(value)["text"]

    data_dir = write_data_folder(tmp_path, documents=make_documents(session, rows))

    assert count_rows(
        queries.pseudonymized_documents(session, data_dir), "doc_id", "text", "n_ip"
    ) == {
        (1, pseudonym, 1): 2,
        (None, filler + pseudonym, 1): 1,
        (2, None, 0): 1,
        (3, "", 0): 1,
        (4, "Version 2.0.", 0): 1,
    }
