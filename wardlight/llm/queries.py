"""Corpus queries. Each applies one operator to a full table in a data directory."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from wardlight.llm import pseudonyms, secret_scan
from wardlight.llm.byte_pairs import BytePairCodec
from wardlight.llm.decontamination import measure_contamination
from wardlight.llm.embedding_dedup import EmbeddingDedup
from wardlight.llm.jaccard_join import JaccardJoin
from wardlight.llm.language_id import train_identifier
from wardlight.llm.substring_dedup import SubstringDedup
from wardlight.llm.token_counts import token_count
from wardlight.llm.toxicity import train_toxicity
from wardlight.sources.catalog import table_path

PSEUDONYM_KEY_SETTING = "spark.wardlight.pseudonymSecret"
CONTEXT_TOKENS = 1024

_DEMO_KEY = "public key for trial runs"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _count_where(array_col: str, field: str, value: str) -> Column:
    return size(F.filter(array_col, lambda item: item[field] == value)).cast("long")


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. Null IDs belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    prediction = train_identifier(docs.filter(~held_out)).identify(col("text"))
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.cross_entropy",
        "verdict.rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.85 (4-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = JaccardJoin(shingle_words=4, threshold=0.85).groups(docs)
    return groups.select("doc_id", "n_shingles", "component_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    codec = BytePairCodec(spark, get_tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", codec.encode(col("text"))["ids"].alias("ids"))
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(codec.pack(col("ids")), 256).alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    n_tokens = token_count(spark, col("text"), get_tokenizer_path("byte_bpe_50k.json"))
    counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    deduplicated = SubstringDedup(window=50).apply(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels to measure accuracy."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(5, 0)
    prediction = train_toxicity(docs, labels.filter(~held_out)).score(
        spark, col("text")
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        size("verdict.clauses").cast("long").alias("n_clauses"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components by cosine similarity >= 0.93."""
    return EmbeddingDedup(threshold=0.93).groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of likely live secrets and examples."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_secrets = F.filter("secrets", lambda secret: secret.kind.isin(base_kinds))
    return secret_scan.with_secrets(docs, secret_scan.scan_secrets(docs)).select(
        "doc_id",
        *(
            _count_where("secrets", "kind", kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(base_secrets), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        _count_where("secrets", "verdict", secret_scan.LIVE).alias("n_live"),
        _count_where("secrets", "verdict", secret_scan.EXAMPLE).alias("n_examples"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements by kind."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms."
        )
        key = _DEMO_KEY
    result = pseudonyms.pseudonymize(spark, col("text"), key.encode())
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = {
        f"n_{kind}": _count_where("spans", "kind", kind)
        for kind in pseudonyms.PII_KINDS
    }
    return (
        docs.select("doc_id", result.alias("result"))
        .select("doc_id", "result.text", "result.spans")
        .withColumns({"n_replaced": size("spans").cast("long"), **counts})
    )
