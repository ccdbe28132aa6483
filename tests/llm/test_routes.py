import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import make_documents
from wardlight.llm import shards
from wardlight.llm.arrays import mix64
from wardlight.llm.routes import FAN_OUT, Route
from wardlight.llm.runtime import materialize


@given(st.integers(1, 10**8), st.integers(2, FAN_OUT))
def test_route_covers_all_ranges_within_fan_out_limit(num_ranges, fan_out):
    hops = Route.to(num_ranges, fan_out).hops

    assert hops[-1] >= num_ranges > fan_out ** (len(hops) - 1) - (num_ranges == 1)
    assert all(b % a == 0 and b // a <= fan_out for a, b in zip((1, *hops), hops))


def test_hot_key_is_balanced_across_relays_of_its_range(spark):
    blocks_df = spark.range(100_000).select(
        lit(7).alias("range"), col("id").alias("sender")
    )

    rows_per_relay = dict(
        blocks_df.groupBy(Route.to(10_000, 100).relay()).count().collect()
    )

    assert set(rows_per_relay) == set(range(700, 800))
    assert max(rows_per_relay.values()) < 1200


@pytest.mark.parametrize("fan_out", [2, 3, FAN_OUT])
def test_shard_frequency_levels_match_exact_counts_for_any_fan_out(spark, fan_out):
    rng = random.Random(8)
    docs = [[0, *rng.choices(range(900), k=rng.randint(0, 20))] for _ in range(120)]
    rows = list(enumerate("".join(f"{number} " for number in doc) for doc in docs))
    counts = Counter(number for doc in docs for number in doc)

    def parse_numbers(shard: dict) -> list[int]:
        return list(map(int, shards.unpack_texts(shard).data.tobytes().split()))

    def compute_keys(shard: dict) -> np.ndarray:
        return mix64(np.array(parse_numbers(shard), np.uint64))

    packed_df = materialize(
        shards.map_shards(
            make_documents(spark, rows),
            lambda _, part: shards.pack_texts(part),
            shards.TEXT_FIELDS,
            200,
        )
    )
    result = packed_df.join(
        shards.compute_frequency_levels(packed_df, compute_keys, 4, fan_out), "shard"
    ).toArrow()

    assert len(result) == packed_df.count() > 20
    for shard in shards.iter_shards(result.to_batches()):
        expected = shards.quantize_counts(
            [counts[number] for number in parse_numbers(shard)]
        )
        assert (
            shards.look_up_levels(compute_keys(shard), shard).tolist()
            == expected.tolist()
        )
        assert shard["n_repeated"] == sum(
            counts[number] > 1 for number in set(parse_numbers(shard))
        )
