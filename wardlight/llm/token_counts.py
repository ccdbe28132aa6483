"""Count byte-level BPE tokens without materializing them."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from wardlight.llm.arrays import segment_sums
from wardlight.llm.pair_merging import SliceCache, merge_pairs
from wardlight.llm.pretokens import pretokenize
from wardlight.llm.runtime import make_text_udf


def _build_byte_decoder() -> dict[str, int]:
    """Map tokenizer characters to bytes. Printable bytes encode as themselves, the rest from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }


def _is_plain_byte_level(tokenizer: dict) -> bool:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (tokenizer["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            token[name] for token in tokenizer["added_tokens"] for name in token_options
        )
    )


class MergeRules:
    """Merge ranks and special tokens loaded from a byte-level BPE tokenizer's JSON file."""

    def __init__(self, path: str):
        tokenizer = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        char_to_byte = _build_byte_decoder().get
        self._ranks = {}
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[
                bytes(map(char_to_byte, left)), bytes(map(char_to_byte, right))
            ] = rank
        special_tokens = [token["content"] for token in tokenizer["added_tokens"]]
        self._specials = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )

    @cached_property
    def _cache(self) -> SliceCache:
        return SliceCache(
            lambda pretoken: len(pretoken) - merge_pairs(pretoken, self._ranks)[0]
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens, offsets = pretokenize(texts)
        token_counts = np.array(
            self._cache.get_all(pretokens.dictionary.to_pylist()), np.int64
        )
        return segment_sums(token_counts[pretokens.indices.to_numpy()], offsets)

    def count(self, texts: pa.Array) -> pa.Array:
        if not self._specials:
            return pa.array(self._count_ordinary(texts))
        parts = pc.split_pattern_regex(texts, self._specials)
        offsets = parts.offsets.to_numpy()
        ordinary_counts = segment_sums(self._count_ordinary(parts.flatten()), offsets)
        return pa.array(ordinary_counts + np.diff(offsets) - 1)


def token_count(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Return the token count of ``text``: its byte length minus the number of BPE merges applied.

    A special token counts as one token, and merges never cross it. Null or empty text has zero
    tokens. Rows are processed independently without a shuffle, so duplicate rows, extra columns
    and empty tables need no special handling. Task memory scales with the task's longest text.
    """
    broadcast_rules = spark.sparkContext.broadcast(MergeRules(tokenizer_path))
    return make_text_udf(
        spark, lambda texts: broadcast_rules.value.count(texts), "long"
    )(text)
