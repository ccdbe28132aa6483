import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    write_data_folder,
    make_documents,
    generate_text,
    count_rows,
)
from wardlight.llm import queries
from wardlight.llm.routes import FAN_OUT
from wardlight.llm.substring_dedup import SubstringDedup
from wardlight.llm.suffix_arrays import build_lcp_array, build_suffix_array


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, byte length, retained bytes and removed spans for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_substring = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - window + 1):
            min_doc_id_by_substring.setdefault(data[offset : offset + window], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_substring[data[offset : offset + window]] < doc_id
            ):
                removal_mask[offset : offset + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        )
        results.append((doc_id, len(data), kept_bytes, removed_spans))
    return results


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 11, b"\xff"]), max_size=30
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda offset: text[offset:])
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected_order], expected_order)
    ]

    suffix_array = build_suffix_array(data)

    assert suffix_array.tolist() == expected_order
    assert build_lcp_array(data, suffix_array, 20).tolist() == [
        min(length, 20) for length in lcp_lengths
    ]


def test_dedup_matches_brute_force_on_edge_case_rows(spark, tmp_path):
    rng = random.Random(6)
    passage = "é" + generate_text(rng, 40)
    other_passage = generate_text(rng, 30)
    long_text = generate_text(rng, 360_000)
    rows = [
        (5, passage),
        (7, f"{passage[:49]}|{passage[100:149]}|{passage[160:]}"),
        (7, passage),
    ]
    rows += [
        (9, other_passage * 2),
        (9, other_passage * 2),
        (None, passage + other_passage),
        (1, None),
        (2, ""),
        (3, "a"),
    ]
    rows += [(-4, long_text[-500:]), (10, long_text), (11, "z" * 3000), (12, "z" * 60)]

    data_dir = write_data_folder(tmp_path, documents=make_documents(spark, rows))

    assert count_rows(queries.repeated_passages(spark, data_dir), "*") == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, kept_bytes, removed_spans in brute_force_substring_dedup(
            rows, 50
        )
    )


@pytest.mark.parametrize(
    "hot_anchor, fan_out", [(3, FAN_OUT), (1000, FAN_OUT), (3, 3), (1000, 2)]
)
def test_removes_overlapping_duplicates_across_shards(strained, hot_anchor, fan_out):
    rng = random.Random(hot_anchor)
    phrases = [generate_text(rng, rng.randint(1, 5)) for _ in range(25)] + ["\0" * 15]
    texts = ["".join(rng.choices(phrases, k=rng.randint(0, 12))) for _ in range(200)]
    rows = [(rng.randrange(150), text) for text in texts]
    dedup = SubstringDedup(20, hot_anchor, shard_bytes=1000, fan_out=fan_out)

    result_df = dedup.apply(make_documents(strained, rows))

    assert Counter(
        (row.doc_id, row.n_bytes, bytes(row.kept), tuple(map(tuple, row.removed)))
        for row in result_df.collect()
    ) == Counter(brute_force_substring_dedup(rows, 20))
