"""Byte-level BPE (byte pair encoding) tokenization and decoding."""

import base64
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from wardlight.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
)
from wardlight.llm.pair_merging import PairRanks, SliceCache, merge_pairs
from wardlight.llm.pretokens import pretokenize
from wardlight.llm.runtime import make_text_udf


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Vocabulary:
    """A BPE vocabulary that maps tokens to ranks. Derived lookup tables are built lazily."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def _pair_ranks(self) -> PairRanks:
        return {
            (token[:split], token[split:]): rank
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        }

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _cache(self) -> SliceCache:
        return SliceCache(self._slice_ids)

    def _slice_ids(self, pretoken: bytes) -> bytes:
        symbols = (
            [pretoken]
            if pretoken in self.ranks
            else merge_pairs(pretoken, self._pair_ranks)[1]
        )
        return array(
            "i", [self.ranks[symbol] for symbol in symbols if symbol]
        ).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        pretokens, pretoken_offsets = pretokenize(texts)
        encoded = pa.array(
            self._cache.get_all(pretokens.dictionary.to_pylist()), pa.binary()
        )
        token_offsets, ids = from_binary_array(
            encoded.take(pretokens.indices), np.int32
        )
        row_offsets = token_offsets[pretoken_offsets]
        starts = lengths_to_offsets(pc.binary_length(self._tokens).take(ids).to_numpy())
        relative_starts = (
            starts[:-1] - np.repeat(starts[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)
        columns = [
            to_list_array(row_offsets, ids),
            to_list_array(row_offsets, relative_starts),
        ]
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    def decode(self, ids: pa.Array) -> pa.Array:
        row_offsets, flat_ids = from_list_array(ids)
        tokens = self._tokens.take(flat_ids)
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary.")
        byte_offsets, data = from_binary_array(tokens, np.uint8)
        return to_binary_array(byte_offsets[row_offsets], data)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts).field("ids")
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


class BytePairCodec:
    """BPE column functions backed by a rank file, which is read once and broadcast.

    The functions run row by row without a shuffle, so duplicate rows, extra columns and empty
    DataFrames need no special handling. Nulls are treated as empty. A task's memory usage scales
    with the length of its longest text.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        vocabulary = spark.sparkContext.broadcast(Vocabulary(read_ranks(ranks_path)))

        def decode(ids: pa.Array) -> pa.Array:
            return vocabulary.value.decode(ids)

        def pack(ids: pa.Array) -> pa.Array:
            row_offsets, flat_ids = from_list_array(ids)
            return to_binary_array(row_offsets, flat_ids.astype("<u4"))

        self._encode = make_text_udf(
            spark,
            lambda texts: vocabulary.value.encode(texts),
            "struct<ids: array<int>, offsets: array<int>>",
        )
        self._round_trip = make_text_udf(
            spark,
            lambda texts: vocabulary.value.round_trip(texts),
            "struct<ids: array<int>, decoded: binary>",
        )
        self._decode = arrow_udf(decode, "binary")
        self._pack = arrow_udf(pack, "binary")

    def encode(self, text: Column) -> Column:
        """Tokenize ``text`` into a struct of token ``ids`` and their starting byte ``offsets``.

        Special tokens are not recognized: their strings are encoded as ordinary text.
        """
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ``ids`` to bytes. An out-of-vocabulary id raises an error."""
        return self._decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode ``text``, returning a struct of token ``ids`` and ``decoded`` bytes.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        return self._round_trip(text)

    def decode_between(self, tokens: Column, start: Column, end: Column) -> Column:
        """Decode only the encoded ``tokens`` that start in the byte range [start, end)."""
        offsets = tokens["offsets"]
        ids_in_range = F.filter(
            tokens["ids"], lambda _, i: (offsets[i] >= start) & (offsets[i] < end)
        )
        return self.decode(ids_in_range)

    def pack(self, ids: Column) -> Column:
        """Serialize ``ids`` as little-endian uint32 values for training loaders to memory-map."""
        return self._pack(ids)
