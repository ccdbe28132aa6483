"""Tests for pre-tokenization, encoding and token counts against reference tokenizer libraries."""

import hashlib
import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    write_data_folder,
    make_documents,
    generate_text,
    count_rows,
)
from wardlight.llm import queries
from wardlight.llm.byte_pairs import BytePairCodec, Vocabulary, read_ranks
from wardlight.llm.pair_merging import SliceCache, merge_pairs
from wardlight.llm.pretokens import pretokenize
from wardlight.llm.token_counts import MergeRules

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_TEXTS = st.lists(
    st.text("''  \n\t\xa0\x1cstrevmldS1½.é漢😀", max_size=14), max_size=5
)
EDGE_CASE_ROWS = [
    (1, "We'll see:  it's 12½°,\n\n isn't it?  "),
    (2, None),
    (3, ""),
    (None, "漢字 😀\x00  \U00010d4a's"),
    (4, "a <|endoftext|><|endoftext|> b<|endoftext|"),
    (5, "twice"),
    (5, "twice"),
    (6, "ab" * 10_000 + " " * 3_000),
    (7, generate_text(random.Random(1), 250_000)),
]


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    ranks = read_ranks(queries.get_tokenizer_path(name))
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None)
@given(TRICKY_TEXTS)
def test_pretokenize_matches_reference_regex(texts):
    slices, text_offsets = pretokenize(pa.array(texts, pa.string()))
    pretokens = [piece.decode() for piece in slices.to_pylist()]

    assert [
        pretokens[start:end] for start, end in zip(text_offsets, text_offsets[1:])
    ] == [regex.findall(PATTERN, text) for text in texts]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {(b"a", b"a"): 1, (b"a", b"b"): 0}

    assert merge_pairs(b"aaaab", ranks) == (2, [b"aa", None, b"a", b"ab", None, None])


def test_slice_cache_respects_max_entries(monkeypatch):
    monkeypatch.setattr(SliceCache, "MAX_ENTRIES", 4)
    cache = SliceCache(len)
    slices = [b"x" * length for length in range(100)]

    assert cache.get_all(slices) == list(range(100))
    assert len(cache) <= 4


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_across_unicode(name):
    code_points = [
        code_point
        for code_point in range(0, 0x32000, 17)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)}1  {chr(code_point)}"
        for code_point in code_points
    ]
    vocabulary = Vocabulary(read_ranks(queries.get_tokenizer_path(name)))

    ids = vocabulary.encode(pa.array(texts)).field("ids")

    assert ids.to_pylist() == list(
        map(load_tiktoken_encoding(name).encode_ordinary, texts)
    )
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_round_trip_of_edge_case_rows(spark, tmp_path):
    reference_encoding = load_tiktoken_encoding("byte_bpe_50k.tiktoken")
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = reference_encoding.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1

    data_dir = write_data_folder(
        tmp_path, documents=make_documents(spark, EDGE_CASE_ROWS)
    )

    assert count_rows(queries.token_round_trip(spark, data_dir), "*") == expected


def test_decode_between_selects_tokens_by_byte_range(spark):
    codec = BytePairCodec(spark, queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))
    docs_df = make_documents(spark, [(1, "One two three four")])
    encoded_df = docs_df.select(codec.encode(col("text")).alias("tokens"))

    decoded_range = codec.decode_between(col("tokens"), lit(3), lit(13))

    assert tuple(encoded_df.select("tokens.offsets", decoded_range).first()) == (
        [0, 3, 7, 13],
        b" two three",
    )


def test_token_counts_match_hugging_face_on_edge_case_rows(spark, tmp_path):
    reference_tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path("byte_bpe_50k.json")
    )
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        count = len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        expected[doc_id, len((text or "").encode()), count, count > 1024] += 1

    data_dir = write_data_folder(
        tmp_path, documents=make_documents(spark, EDGE_CASE_ROWS)
    )

    assert count_rows(queries.token_counts(spark, data_dir), "*") == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        MergeRules(queries.get_tokenizer_path("word_bpe_49k.json"))
