"""Tests for language identification. All languages used here are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import write_data_folder, make_documents, generate_text
from wardlight.llm import queries
from wardlight.llm.kneser_ney import Grams, compute_ngram_probabilities, train_models
from wardlight.llm.language_id import train_identifier
from wardlight.llm.runtime import workspace

SYLLABLES = {
    "aa": "ba do ki lu me no pi ra su te",
    "bb": "sch ung ä ter ich ö en ba zu ke",
}


def reference_kneser_ney_probability(texts: list[str], ngram: str) -> float:
    """Compute the interpolated Kneser-Ney probability, from the highest order to the lowest.

    The start of each text is padded with NUL characters.
    """
    order = len(ngram)
    padded = ["\0" * (order - 1) + text for text in texts]
    counts = Counter(
        text[i : i + order] for text in padded for i in range(len(text) - order + 1)
    )
    probability, backoff_weight = 0.0, 1.0
    while ngram:
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        if successor_counts := [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]:
            probability += (
                backoff_weight
                * max(counts[ngram] - discount, 0)
                / sum(successor_counts)
            )
            backoff_weight *= discount * len(successor_counts) / sum(successor_counts)
        counts, ngram = Counter(other[1:] for other in counts), ngram[1:]
    return probability + backoff_weight * 2.0**-17


def train_test_models(spark, texts: list[str], max_grams: int):
    train_df = make_documents(spark, [(0, text, "aa") for text in texts]).select(
        "lang", "text"
    )
    with workspace(spark) as checkpoint:
        return list(train_models(train_df, 3, max_grams, checkpoint).values())


def test_probabilities_match_reference_implementation(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 15) for _ in range(6)]
    ngrams = Grams.of(pa.array(["--Bado, 12 kixé!"]), 3)

    (probabilities,) = compute_ngram_probabilities(
        train_test_models(spark, texts, 10**6), ngrams.distinct
    )

    normalized = "\0\0bado kixé "
    expected = [
        reference_kneser_ney_probability(texts, normalized[i : i + 3])
        for i in range(10)
    ]
    assert probabilities[ngrams.numbers] == pytest.approx(expected)


def test_pruned_model_probabilities_sum_to_one(spark):
    models = train_test_models(
        spark, [generate_text(random.Random(2), 300)], max_grams=60
    )
    ba_trigrams = np.array(
        [(ord("b"), ord("a"), symbol) for symbol in range(2**17)], np.uint32
    )

    assert next(
        compute_ngram_probabilities(models, ba_trigrams)
    ).sum() == pytest.approx(1)


def test_handles_edge_cases_and_unknown_languages(spark, tmp_path):
    rng, rows = random.Random(3), []
    for doc_id in range(400):
        lang = rng.choice(list(SYLLABLES))
        label = "leak" if zlib.crc32(str(doc_id).encode()) % 4 == 2 else lang
        rows.append((doc_id, generate_text(rng, 40, SYLLABLES[lang]), label, lang))
    edge_cases = {
        1000: (None, "und", True),
        1001: ("", "und", True),
        1002: ("12 ?! 😀", "und", True),
        1003: (generate_text(rng, 30).upper().replace(" ", " | 7 "), "aa", False),
        1004: (generate_text(rng, 200_000, SYLLABLES["bb"]), "bb", False),
        None: (generate_text(rng, 30), "aa", False),
    }
    unknown_lang_row = (2000, generate_text(rng, 30, "да не ро ми ст"))
    docs = make_documents(
        spark,
        [
            *rows,
            unknown_lang_row,
            *[(key, text) for key, (text, *_) in edge_cases.items()] * 2,
        ],
    )

    result = queries.document_languages(
        spark, write_data_folder(tmp_path, documents=docs)
    ).collect()

    by_id = {row.doc_id: row for row in result}
    assert len(result) == 413 and all(0 <= row.score <= 1 for row in result)
    assert all(by_id[key].held_out == (lang == "leak") for key, _, lang, _ in rows)
    assert all(
        (by_id[key].lang_pred, by_id[key].rejected) == (true_lang, False)
        for key, *_, true_lang in rows
    )
    assert all(
        (by_id[key].lang_pred, by_id[key].rejected) == edge_cases[key][1:]
        for key in edge_cases
    )
    assert by_id[2000].rejected and by_id[2000].lang_pred in SYLLABLES


def test_learns_language_whose_only_document_is_in_calibration_split(spark):
    rows = [
        (doc_id, generate_text(random.Random(doc_id), 9), "aa") for doc_id in range(200)
    ]
    single_doc_df = (
        make_documents(spark, rows)
        .filter("pmod(xxhash64(text), 10) = 0")
        .orderBy("doc_id")
        .limit(1)
    )

    assert train_identifier(single_doc_df).languages == ["aa"]


def test_held_out_accuracy_on_sample_data(spark, medium_data):
    docs = queries.read_corpus_table(spark, medium_data, "documents")
    result = (
        queries.document_languages(spark, medium_data)
        .filter("held_out")
        .join(docs, "doc_id")
    )

    is_correct = (col("lang_pred") == col("lang")) & ~col("rejected")
    assert result.agg(avg(is_correct.cast("int"))).first()[0] > 0.97
