"""The abusive sentences in this file are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import write_data_folder, make_documents, generate_text
from wardlight.llm import queries
from wardlight.llm.toxicity import ToxicityModel
from wardlight.llm.toxicity_grammar import Context, Lexicon
from wardlight.session import records_to_df


def score_toxicity(*texts: str) -> list[dict]:
    return ToxicityModel.untrained().score_texts(pa.array(texts)).to_pylist()


@pytest.mark.parametrize(
    ("toxic", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("YOU’RE TRASH", "Take out the trash, will you"),
        ("I will kill you", "I will kill the process"),
        ("I am going to hurt you", "I am not going to hurt you"),
        ("Go kill yourself", "Smoking can kill you"),
        ("He said hello. You are a moron!", "He said you are a moron."),
        ('She wrote "hello", you moron', "The note read “you moron”"),
    ],
)
def test_score_depends_on_clause_context(toxic, harmless):
    assert [row["score"] >= 0.5 for row in score_toxicity(toxic, harmless)] == [
        True,
        False,
    ]


def test_context_flags_combine_and_reset_at_clause_and_text_boundaries():
    texts = pa.array(["She said you are no fool; fool", "you", "", "fool"])

    contexts = [(match.text, match.context) for match in Lexicon().matches(texts)]

    assert contexts == [
        (0, Context.REPORTED | Context.NEGATED | Context.AIMED),
        (0, 0),
        (3, 0),
    ]


def test_matched_clauses_are_reported_with_scores():
    (row,) = score_toxicity("Héllo there. You stupid clown! Bye")

    assert row["clauses"] == [{"start": 13, "end": 30, "score": pytest.approx(8)}]


def test_insults_are_learned_from_training_labels_only(spark, tmp_path):
    rng, rows, labels = random.Random(7), [], []
    for doc_id in range(600):
        words = generate_text(rng, 30).split()
        is_held_out = zlib.crc32(str(doc_id).encode()) % 5 == 0
        if doc_id % 6 == 0:
            words[3], words[20] = (f"grunx{generate_text(rng, 1)}" for _ in range(2))
        elif is_held_out:
            words[3] = words[20] = "leaked"
        rows.append((doc_id, " ".join(words)))
        labels.append({"doc_id": doc_id, "toxic": int(doc_id % 6 == 0 or is_held_out)})
    rows += [rows[0], (1001, None), (1003, ""), (None, "fine")]
    rows.append((1002, f"{generate_text(rng, 200_000)} Grunxé, grunxo!"))
    labels += [labels[0], {"toxic": 1}, {"doc_id": 1003}, {"doc_id": 1001, "toxic": 1}]
    tables = {
        "documents": make_documents(spark, rows),
        "labels": records_to_df(spark, labels, "doc_id long, toxic int"),
    }

    result = queries.toxicity_scores(
        spark, write_data_folder(tmp_path, **tables)
    ).collect()

    assert len(result) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert {row.doc_id for row in result if row.predicted} == {*range(0, 600, 6), 1002}


def test_held_out_f1_score_on_sample_data(spark, medium_data):
    labels_df = queries.read_corpus_table(spark, medium_data, "labels")
    result_df = (
        queries.toxicity_scores(spark, medium_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )

    f1 = (
        2
        * F.sum(col("predicted") * col("toxic"))
        / (F.sum("predicted") + F.sum("toxic"))
    )
    assert result_df.agg(f1).first()[0] > 0.7
