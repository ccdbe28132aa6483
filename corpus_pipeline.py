"""Preprocessing pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve the input columns, regardless of their names. Every stage accepts
an empty DataFrame, and no stage truncates long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, size

from wardlight.llm.byte_pairs import BytePairCodec
from wardlight.llm.decontamination import measure_contamination
from wardlight.llm.documents import exclude_documents
from wardlight.llm.jaccard_join import JaccardJoin, deduplicate_by_group
from wardlight.llm.language_id import identify_out_of_fold
from wardlight.llm.queries import read_corpus_table, get_tokenizer_path
from wardlight.llm.runtime import materialize, workspace
from wardlight.llm.secret_scan import redact_secrets, scan_secrets


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Rows with a null ``lang`` are excluded from training but are still classified and filtered.
    """
    return docs.filter(~identify_out_of_fold(docs)["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate group.

    Documents are grouped when their 5-word shingles have a Jaccard similarity of at least 0.8.
    Exact duplicate rows are removed too. Documents without words are never grouped or dropped.
    """
    return deduplicate_by_group(
        docs, JaccardJoin(shingle_words=5, threshold=0.8).groups(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Null texts never match."""
    overlap_df = measure_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )
    return exclude_documents(docs, overlap_df.filter(col("n_hit") > 0))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except example values shared by many sources. No rows are dropped."""
    return redact_secrets(docs, scan_secrets(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token IDs decode back to the original text.

    A null text produces no tokens.
    """
    codec = BytePairCodec(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    text = coalesce("text", lit(""))
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        sha2(text, 256).alias("text_sha256"),
        codec.round_trip(text).alias("tokens"),
    )
    return encoded_df.withColumns(
        {
            "token_ids": col("tokens.ids"),
            "n_tokens": size("tokens.ids").cast("long"),
            "round_trips": sha2("tokens.decoded", 256) == col("text_sha256"),
        }
    ).drop("tokens")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_credentials),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing and reading back each result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, encode_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(encode_stage(spark, docs, sf_dir))
