"""Helpers for building small synthetic corpora."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlight.session import records_to_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row shard text_hash node size start end count score kept kind ids result".split()
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return records_to_df(spark, records, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def write_data_folder(folder, **tables: DataFrame) -> str:
    """Write each table to the Parquet path the queries read, adding conflicting columns."""
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ba do ki lu me no pi ra su te"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
