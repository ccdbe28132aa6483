"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, then mapped to a valid value of the same format by a keyed permutation.
Equal values get the same pseudonym across documents and runs, and distinct values get distinct
ones, without a lookup table. Anyone with the key can reverse the mapping, so keep it secret.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce

from wardlight.llm.feistel import FeistelCipher
from wardlight.llm.runtime import let, make_text_udf

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_MONTH_PATTERN = f"(?P<month>{'|'.join(_MONTHS)})"
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_NUMBER = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
_NATIONAL_PHONE_DIGITS = 10
_STANDARD_CARD_DIGITS = 16


def _permute_alphanumerics(
    cipher: FeistelCipher, text: str, tweak: str, keep: int = 0
) -> str:
    """Permute the alphanumerics after the first ``keep``, preserving case and punctuation."""
    slots = [
        (position, alphabet)
        for position, character in enumerate(text)
        for alphabet in (digits, ascii_lowercase, ascii_uppercase)
        if character in alphabet
    ][keep:]
    values = [alphabet.index(text[position]) for position, alphabet in slots]
    permuted = cipher.permute_digits(
        values, [len(alphabet) for _, alphabet in slots], tweak
    )
    result = list(text)
    for (position, alphabet), value in zip(slots, permuted):
        result[position] = alphabet[value]
    return "".join(result)


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the card's check digit is valid."""
    values = [int(character) for character in reversed(number) if character in digits]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97


def _pseudonymize_card(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Replace a card number, preserving its first digit and Luhn remainder (and so its validity).

    16-digit numbers are replaced even if the check fails, as a mistyped number still leaks a card.
    """
    remainder = luhn_remainder(match[0])
    if remainder and sum(map(str.isdigit, match[0])) != _STANDARD_CARD_DIGITS:
        return None
    payload = _permute_alphanumerics(cipher, match[0][:-1], "card", keep=1)
    return payload + str((remainder - luhn_remainder(payload + "0")) % 10)


def _pseudonymize_iban(cipher: FeistelCipher, match: re.Match) -> str | None:
    if iban_remainder(match[0]) != 1:
        return None
    country = match[0][:2]
    account = _permute_alphanumerics(cipher, match[0][4:], f"iban {country}")
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"


def _pseudonymize_ssn(cipher: FeistelCipher, match: re.Match) -> str | None:
    if not _SOCIAL_SECURITY_NUMBER.fullmatch(match[0]):
        return None
    number = _permute_alphanumerics(cipher, match[0], "ssn")
    while not _SOCIAL_SECURITY_NUMBER.fullmatch(number):
        number = _permute_alphanumerics(cipher, number, "ssn")
    return number


def _pseudonymize_phone(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Replace the last ten digits, so a number maps the same with or without its country code."""
    num_digits = sum(map(str.isdigit, match[0]))
    if not 8 <= num_digits <= 15:
        return None
    keep = max(num_digits - _NATIONAL_PHONE_DIGITS, int(match[0].startswith("+")))
    return _permute_alphanumerics(cipher, match[0], "phone", keep)


def _pseudonymize_ip_address(cipher: FeistelCipher, match: re.Match) -> str | None:
    octets = [
        (int(octet), _OCTETS_BY_WIDTH[len(octet)]) for octet in match[0].split(".")
    ]
    if any(value not in valid_range for value, valid_range in octets):
        return None
    values = [valid_range.index(value) for value, valid_range in octets]
    permuted = cipher.permute_digits(
        values, [len(valid_range) for _, valid_range in octets], "ip"
    )
    return ".".join(
        str(valid_range[value]) for value, (_, valid_range) in zip(permuted, octets)
    )


def _pseudonymize_email(cipher: FeistelCipher, match: re.Match) -> str:
    local_part, _, domain = match[0].partition("@")
    return f"{_permute_alphanumerics(cipher, local_part, f'email {domain.lower()}')}@{domain}"


def _pseudonymize_date(cipher: FeistelCipher, match: re.Match) -> str | None:
    """Replace a date, mapping it to the same new date regardless of its format."""
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        day_index = _DATE_ORDINALS.index(
            date(int(match["year"]), month, int(match["day"])).toordinal()
        )
    except ValueError:
        return None
    new_date = date.fromordinal(
        _DATE_ORDINALS[cipher.permute(day_index, len(_DATE_ORDINALS), "date")]
    )
    parts = {
        "year": str(new_date.year),
        "month": (
            _MONTHS[new_date.month - 1]
            if has_month_name
            else f"{new_date.month:0{len(match['month'])}}"
        ),
        "day": (
            str(new_date.day)
            if has_month_name
            else f"{new_date.day:0{len(match['day'])}}"
        ),
    }
    result = match[0]
    for name in sorted(parts, key=match.start, reverse=True):
        start, end = (position - match.start() for position in match.span(name))
        result = result[:start] + parts[name] + result[end:]
    return result


@dataclass(frozen=True)
class PiiFormat:
    """A PII pattern and a function that returns a match's pseudonym, or None if it is invalid."""

    kind: str
    pattern: str
    pseudonym: Callable[[FeistelCipher, re.Match], str | None]

    @cached_property
    def standing_alone(self) -> re.Pattern:
        """The compiled pattern, excluding matches inside a longer word or dotted number."""
        bounded_pattern = (
            rf"(?<![A-Za-z\d])(?<!\d\.)(?:{self.pattern})(?![A-Za-z\d]|\.\d)"
        )
        return re.compile(bounded_pattern, re.ASCII)


# When matches overlap, the leftmost takes precedence. Ties go to the format listed first.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z\d][\w.%+-]{0,63}@(?:[A-Za-z\d-]+\.)+[A-Za-z]{2,}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiFormat(
        "date",
        r"(?P<year>\d{4})[-/](?P<month>\d\d)[-/](?P<day>\d\d)(?:T\d\d)?",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date", r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4})", _pseudonymize_date
    ),
    PiiFormat(
        "date",
        r"(?P<day>\d\d?)[./](?P<month>\d\d?)[./](?P<year>\d{4})",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        rf"(?P<day>\d\d?) {_MONTH_PATTERN} (?P<year>\d{{4}})",
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        rf"{_MONTH_PATTERN} (?P<day>\d\d?), (?P<year>\d{{4}})",
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone", r"\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ -]?\d){5,12}", _pseudonymize_phone
    ),
)
PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
_RESULT_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)
_RESULT_TYPE = (
    "struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>"
)


def _replace_matches(
    cipher: FeistelCipher, text: str, formats: list[PiiFormat]
) -> tuple[str, list]:
    matches = [
        (match, pii_format)
        for pii_format in formats
        for match in pii_format.standing_alone.finditer(text)
    ]
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for match, pii_format in sorted(matches, key=lambda pair: pair[0].start()):
        if match.start() >= input_pos and (
            pseudonym := pii_format.pseudonym(cipher, match)
        ):
            start = output_pos + match.start() - input_pos
            parts += [text[input_pos : match.start()], pseudonym]
            input_pos = match.end()
            output_pos = start + len(pseudonym)
            spans.append((pii_format.kind, start, output_pos))
    return "".join([*parts, text[input_pos:]]), spans


def replace_personal_data(cipher: FeistelCipher, texts: pa.Array) -> pa.Array:
    """Return each pseudonymized text (null if nothing was replaced) and its replacement spans."""
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, "[0-9@]"))
    candidate_texts = texts.take(candidate_rows)
    formats_by_row = {}
    for pii_format in PII_FORMATS:
        for row in candidate_rows.filter(
            pc.match_substring_regex(candidate_texts, pii_format.pattern)
        ).to_pylist():
            formats_by_row.setdefault(row, []).append(pii_format)
    results = [(None, [])] * len(texts)
    for row, formats in formats_by_row.items():
        text, spans = _replace_matches(cipher, texts[row].as_py(), formats)
        results[row] = (text if spans else None, spans)
    return pa.array(results, _RESULT_ARROW_TYPE)


def pseudonymize(spark: SparkSession, text: Column, key: bytes) -> Column:
    """Return a struct of the pseudonymized ``text`` and replacement ``spans`` (kind, start, end).

    Replaces card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, the local
    part of email addresses, and dates from 1900 to 2099. Spans are code point offsets into the new
    text. Texts without PII, including null and empty ones, are returned unchanged with no spans.
    Rows are processed independently without a shuffle, so duplicate rows, extra columns and empty
    tables need no special handling. Texts are scanned in full regardless of length.
    """
    replace_udf = make_text_udf(
        spark, partial(replace_personal_data, FeistelCipher(key)), _RESULT_TYPE
    )
    return let(
        replace_udf(text),
        lambda result: result.withField("text", coalesce(result["text"], text)),
    )
