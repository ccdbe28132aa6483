"""Detect credentials and distinguish leaks from examples by their number of distinct owners.

A key from a tutorial appears under many unrelated owners. A real key appears under one owner,
however many of that owner's repositories contain it. Only hashes of the values are shuffled.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlight.llm.documents import DOCUMENT_KEY, document_key, join_document_results
from wardlight.llm.runtime import materialize, make_text_udf

EXAMPLE, LIVE, WEAK = "example", "live", "weak"
REDACTED = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A detection regex. The candidate value is its only capture group, or else the full match."""

    kind: str
    pattern: str
    min_length: int = 0


# Matches of these rules are always reported.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Published token formats. Matches are reported only when classified as live.
ADDITIONAL_RULES = (
    Rule(
        "vendor",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
    ),
    Rule("jwt", r"\beyJ[\w-]{8,512}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"\b[Bb]earer +([\w.~+/=-]{20,})"),
    Rule("url", r"://[^\s/:@]+:([^\s/@]{6,})@"),
    Rule("key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\r\n]{32,})"),
)

_RULES = BASE_RULES + ADDITIONAL_RULES
_COMBINED_PATTERN = "|".join(rule.pattern for rule in _RULES)
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your[_-]|x{5}|12345678", re.I
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.5
_CANDIDATES_DDL = (
    "array<struct<start: int, rule: int, end: int, kind: string, "
    "value_hash: binary, looks_live: boolean>>"
)
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "rule": pa.int32(),
        "end": pa.int32(),
        "kind": pa.string(),
        "value_hash": pa.binary(),
        "looks_live": pa.bool_(),
    }
)


def _is_likely_real_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER_PATTERN.search(
        value
    )


def _iter_candidates(text: str) -> Iterator[tuple]:
    for rule_index, rule in enumerate(_RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            value = match[match.lastindex or 0]
            if len(value) >= rule.min_length:
                digest = hashlib.sha256(value.encode()).digest()[:16]
                yield match.start(), rule_index, match.end(), rule.kind, digest, _is_likely_real_secret(
                    value
                )


def _extract_candidates(texts: pa.Array) -> pa.Array:
    prefiltered = pc.if_else(
        pc.match_substring_regex(texts, _COMBINED_PATTERN), texts, ""
    ).to_pylist()
    candidates = [list(_iter_candidates(text)) if text else [] for text in prefiltered]
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    min_example_owners: int = 5,
    min_example_repositories: int = 10,
) -> DataFrame:
    """Return one row per secret in each distinct document, classified using corpus-wide counts.

    A value is an ``example`` if it appears under at least ``min_example_owners`` owners and in at
    least ``min_example_repositories`` repositories. Otherwise it is ``live`` if it has high entropy
    and is not a placeholder, or else ``weak``. By default each document is its own repository.

    Output columns are doc_id, text_hash, start, rule, end, kind, n_owners, n_repositories and
    verdict. Offsets are zero-based code point positions spanning the full match; ``end`` is
    exclusive. ``rule`` is an index into ``BASE_RULES + ADDITIONAL_RULES``.

    Null texts, empty texts and empty tables produce no rows. A null owner or repository counts as
    one distinct value. Duplicate rows count once, and extra columns are ignored. Texts are scanned
    in full regardless of length.
    """
    candidates_udf = make_text_udf(
        docs.sparkSession, _extract_candidates, _CANDIDATES_DDL
    )
    scanned = docs.select(
        *document_key(),
        xxhash64(owner_col).alias("owner"),
        xxhash64(owner_col, lit("/"), repository_col).alias("repository"),
        candidates_udf(col("text")).alias("candidates"),
    )
    candidates = materialize(
        scanned.select("*", inline("candidates")).drop("candidates")
    )
    ownership_counts = (
        candidates.groupBy("value_hash", "owner")
        .agg(count_distinct("repository").alias("repositories"))
        .groupBy("value_hash")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    verdict = when(is_example, EXAMPLE).when(col("looks_live"), LIVE).otherwise(WEAK)
    return materialize(
        candidates.drop("owner", "repository")
        .distinct()
        .join(materialize(ownership_counts), "value_hash")
        .withColumn("verdict", verdict)
        .filter((col("rule") < len(BASE_RULES)) | (col("verdict") == LIVE))
        .drop("value_hash", "looks_live")
    )


def _group_by_document(secrets: DataFrame) -> DataFrame:
    secret = struct(
        "start", "rule", "end", "kind", "n_owners", "n_repositories", "verdict"
    )
    return secrets.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(secret)).alias("secrets")
    )


def with_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Add a ``secrets`` column with each document's scan results, sorted by start and then rule."""
    joined, result_col = join_document_results(docs, _group_by_document(secrets))
    return joined.withColumn(
        "secrets", coalesce(col(result_col)["secrets"], array())
    ).drop(result_col)


def _redact_texts(texts: pa.Array, secrets: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), secrets.to_pylist()):
        segments, position = [], 0
        for span in spans or ():
            if span["start"] >= position:
                segments.append(text[position : span["start"]])
            position = max(position, span["end"])
        results.append(text and REDACTED.join([*segments, text[position:]]))
    return pa.array(results, pa.string())


def _redact_column(text: Column, secrets: Column) -> Column:
    text_to_redact = when(secrets.isNotNull(), make_valid_utf8(text))
    return coalesce(arrow_udf(_redact_texts, "string")(text_to_redact, secrets), text)


def redact_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Replace each secret in ``docs`` with a redaction marker, except widely copied examples.

    Overlapping secrets share one marker. All rows are preserved, and null texts stay null. If an
    ``n_chars`` column exists, it is recomputed for the redacted texts.
    """
    joined, result_col = join_document_results(
        docs, _group_by_document(secrets.filter(col("verdict") != EXAMPLE))
    )
    joined = joined.withColumn(
        "text", _redact_column(col("text"), col(result_col)["secrets"])
    )
    if "n_chars" in docs.columns:
        length = when(col(result_col).isNull(), col("n_chars")).otherwise(
            F.length("text")
        )
        joined = joined.withColumn("n_chars", length)
    return joined.drop(result_col)
