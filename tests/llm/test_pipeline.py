import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    write_data_folder,
    make_documents,
    generate_text,
    count_rows,
)
from tests.llm.test_decontamination import make_benchmark
from tests.llm.test_embedding_dedup import make_embeddings
from tests.llm.test_tokens import load_tiktoken_encoding
from wardlight.llm import queries
from wardlight.llm.runtime import materialize
from wardlight.session import records_to_df

# Fake credential, used only in tests.
SECRET = "password=Hc4uW9eKs27Bd"


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(8)
    clean_texts = {doc_id: generate_text(rng, 80) for doc_id in range(100)}
    benchmark_text = generate_text(rng, 20)
    text_before_secret = generate_text(rng, 80)
    dirty_texts = {
        200: generate_text(rng, 40, "да не ро ми ст"),
        201: clean_texts[1],
        202: f"{clean_texts[2]} ba",
        203: f"{generate_text(rng, 60)} {benchmark_text}",
        204: f"{text_before_secret} {SECRET}",
    }
    docs = make_documents(
        spark,
        [
            (doc_id, text, "aa", "web")
            for doc_id, text in (clean_texts | dirty_texts).items()
        ],
    )
    data_dir = write_data_folder(
        tmp_path, documents=docs, benchmark=make_benchmark(spark, [(1, benchmark_text)])
    )

    result = corpus_pipeline.run(spark, data_dir).collect()

    decode = load_tiktoken_encoding("byte_bpe_50k.tiktoken").decode
    assert sorted((row.doc_id, decode(row.token_ids)) for row in result) == [
        *clean_texts.items(),
        (204, f"{text_before_secret} [SECRET]"),
    ]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in result)


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    rng = random.Random(9)
    duplicate_text = generate_text(rng, 30)
    benchmark_text = generate_text(rng, 10)
    rows = [
        (1, duplicate_text, "aa"),
        (1, duplicate_text, "aa"),
        (1, benchmark_text),
        (2, None, "aa"),
        (2, None),
        (3, ""),
    ]
    rows += [
        (None, generate_text(rng, 30)),
        (None, duplicate_text),
        (4, generate_text(rng, 200_000), "aa", "web"),
    ]
    tables = {
        "documents": make_documents(spark, rows),
        "benchmark": make_benchmark(spark, [(None, benchmark_text)]),
    }
    return write_data_folder(tmp_path_factory.mktemp("odd"), **tables)


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        ("language_id", {1: 3, None: 2, 4: 1}),
        ("near_duplicates", {1: 2, 2: 2, 3: 1, None: 1, 4: 1}),
        ("decontamination", {1: 2, 2: 2, 3: 1, None: 2, 4: 1}),
        ("secret_scan", {1: 3, 2: 2, 3: 1, None: 2, 4: 1}),
        ("byte_bpe", {1: 3, 2: 2, 3: 1, None: 2, 4: 1}),
    ],
)
def test_stage_handles_edge_cases(strained, odd_folder, stage, ids):
    docs = queries.read_corpus_table(strained, odd_folder, "documents")

    result = materialize(
        dict(corpus_pipeline.STAGES)[stage](strained, docs, odd_folder)
    )

    assert count_rows(result, "doc_id") == {
        (doc_id,): count for doc_id, count in ids.items()
    }
    if stage != "byte_bpe":
        assert result.dtypes == docs.dtypes and count_rows(result, "*") <= count_rows(
            docs, "*"
        )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("empty"),
        documents=make_documents(spark, []),
        benchmark=make_benchmark(spark, []),
        embeddings=make_embeddings(spark, []),
        labels=records_to_df(spark, [], "doc_id long, toxic int"),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_overlap,
        queries.document_languages,
        queries.near_duplicate_groups,
        queries.token_round_trip,
        queries.token_counts,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.embedding_groups,
        queries.secret_spans,
        queries.pseudonymized_documents,
        corpus_pipeline.run,
    ],
)
@pytest.mark.filterwarnings("ignore:.*pseudonyms")
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
