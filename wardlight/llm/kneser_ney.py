"""Interpolated Kneser-Ney character models, trained on Spark and stored in sorted hash arrays."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log2,
    map_from_arrays,
    octet_length,
    sequence,
    struct,
    substr,
    when,
)

from wardlight.llm.arrays import (
    to_binary_array,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from wardlight.llm.runtime import Batches, Store, map_batches, partial_sums
from wardlight.llm.texts import (
    LETTER,
    Texts,
    character_classes,
    all_unicode_characters,
    slice_by_bytes,
)

_SYMBOL_BYTES = 4
_START, _GAP = 0, ord(" ")
# Unigrams back off to an approximately uniform distribution over all Unicode letters.
_UNIFORM_PROBABILITY = 2.0**-17


@cache
def _build_symbol_table() -> np.ndarray:
    """Map letters and combining marks to lowercase, and all other characters to ``_GAP``."""
    characters = all_unicode_characters()
    is_mark = pc.match_substring_regex(characters, r"\pM").to_numpy(
        zero_copy_only=False
    )
    lowercase = Texts.of(pc.utf8_lower(characters)).characters().points
    return np.where(is_mark | (character_classes() == LETTER), lowercase, _GAP).astype(
        "<u4"
    )


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of symbols. Rows of different lengths hash differently."""
    keys = np.zeros(len(ngrams), np.uint64)
    for column, factor in zip(
        ngrams.T, mix64(np.arange(1, ngrams.shape[1] + 1, dtype=np.uint64))
    ):
        keys += (column + 1) * factor
    return keys


@dataclass(frozen=True)
class Grams:
    """The n-gram ending at each symbol of a batch of texts, encoded as an index into ``distinct``.

    Each run of non-letters collapses to one gap symbol, so digits and markup do not affect scores.
    """

    distinct: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        characters = Texts.of(texts).characters()
        symbols = _build_symbol_table().take(characters.points)
        keep_mask = np.append(symbols != _GAP, True)
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[characters.offsets] = (
            np.append(symbols, _GAP)[characters.offsets] != _GAP
        )
        offsets = lengths_to_offsets(segment_sums(keep_mask[:-1], characters.offsets))
        padded = np.insert(symbols[keep_mask[:-1]], np.repeat(offsets, order), _START)
        windows = sliding_window_view(padded, order)
        valid_rows = np.flatnonzero(windows[:, -1] != _START)
        encoded = pa.array(_keys(windows)[valid_rows]).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        distinct_rows = np.empty(len(encoded.dictionary), np.intp)
        distinct_rows[ngram_ids] = valid_rows
        is_letter = character_classes().take(characters.points) == LETTER
        has_letter = segment_sums(is_letter, characters.offsets, bool)
        return cls(windows[distinct_rows], ngram_ids, offsets, has_letter)


class SortedHashIndex:
    """A map from 64-bit keys to numeric values, with lookup by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._values = values[sort_order]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self._keys[:-1], keys)
        return np.where(self._keys[indices] == keys, self._values[indices], default)


class CharacterModel:
    """A character n-gram model of one language.

    P(symbol | context) = discounted(n-gram) + backoff(context) * P(symbol | shorter context),
    where ``shares`` holds the discounted probabilities. The backoff weight is the probability mass
    not assigned to a context's stored n-grams, so probabilities still sum to one after pruning.
    """

    def __init__(self, ngrams: pa.Table, discounts: dict[int, float]):
        keys, context_keys, discounted_probs = [], [], []
        for order, discount in discounts.items():
            order_ngrams = ngrams.filter(pc.field("order") == order)
            symbols = from_binary_array(order_ngrams["gram"], "<u4")[1].reshape(
                -1, order
            )
            keys.append(_keys(symbols))
            context_keys.append(_keys(symbols[:, :-1]))
            discounted_probs.append(
                (order_ngrams["count"].to_numpy() - discount)
                / order_ngrams["total"].to_numpy()
            )
        context_keys, context_ids = np.unique(
            np.concatenate(context_keys), return_inverse=True
        )
        self.shares = SortedHashIndex(
            np.concatenate(keys), np.concatenate(discounted_probs)
        )
        self.backoffs = SortedHashIndex(
            context_keys, 1 - np.bincount(context_ids, np.concatenate(discounted_probs))
        )


def compute_ngram_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last symbol given its context."""
    lookups = [
        [
            np.unique(_keys(ngrams[:, -order:end]), return_inverse=True)
            for end in (None, -1)
        ]
        for order in range(1, ngrams.shape[1] + 1)
    ]
    for model in models:
        probs = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for (keys, key_ids), (context_keys, context_ids) in lookups:
            backoffs = model.backoffs.get(context_keys, 1.0)[context_ids]
            probs = model.shares.get(keys, 0.0)[key_ids] + backoffs * probs
        yield probs


def _count_ngrams(examples_df: DataFrame, order: int) -> DataFrame:
    def count_per_chunk(batches: Batches) -> Iterator[pa.Table]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in slice_by_bytes(texts):
                    ngrams = Grams.of(texts[chunk], order)
                    num_distinct = len(ngrams.distinct)
                    ngram_bytes = to_binary_array(
                        np.arange(num_distinct + 1) * order, ngrams.distinct.ravel()
                    )
                    columns = [
                        pa.repeat(lang, num_distinct),
                        ngram_bytes,
                        np.bincount(ngrams.numbers),
                    ]
                    yield pa.table(columns, ["lang", "gram", "count"])

    partial_counts_df = map_batches(
        examples_df,
        lambda batches: partial_sums(count_per_chunk(batches), ["lang", "gram"]),
        "lang string, gram binary, count long",
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _with_continuation_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Append the lower-order n-grams, each with its count of distinct preceding symbols."""
    num_dropped = explode(sequence(lit(0), lit(order - 2)))
    suffix = substr("gram", col("dropped") * _SYMBOL_BYTES + 1).alias("longer")
    suffixes_df = (
        counts_df.withColumn("dropped", num_dropped).select("lang", suffix).distinct()
    )
    lower_order_ngram = substr("longer", lit(_SYMBOL_BYTES + 1)).alias("gram")
    return counts_df.union(suffixes_df.groupBy("lang", lower_order_ngram).count())


def _estimate_discount(num_singletons: int, num_doubletons: int) -> float:
    """Return the standard discount estimate n1 / (n1 + 2 * n2), smoothed to lie in (0, 1)."""
    return (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)


def _find_pruning_level(counts_by_level: Counter, budget: int) -> int:
    for level in sorted(counts_by_level, reverse=True):
        budget -= counts_by_level[level]
        if budget < 0:
            return level + 1
    return 0


def train_models(
    examples_df: DataFrame, order: int, max_ngrams: int, store: Store
) -> dict[str, CharacterModel]:
    """Train one model per language on all of ``examples_df`` (lang, text), sorted by language.

    All counting runs on Spark. Each language is then pruned to its most frequent n-grams, within an
    equal share of ``max_ngrams``, which bounds the data that is collected and broadcast.
    """
    counts_df = _with_continuation_counts(
        store(_count_ngrams(examples_df, order)), order
    )
    byte_length = octet_length("gram")
    counts_df = store(counts_df).withColumns(
        {
            "order": (byte_length / _SYMBOL_BYTES).cast("int"),
            "level": ceil(log2("count")),
        }
    )
    order_counts = Counter()
    level_counts = defaultdict(Counter)
    for lang, ngram_order, level, ngrams in (
        counts_df.groupBy("lang", "order", "level").count().collect()
    ):
        order_counts[lang, ngram_order, level] = ngrams
        level_counts[lang][level] += ngrams
    if not level_counts:
        return {}
    min_levels = [
        _find_pruning_level(counts, max_ngrams // len(level_counts))
        for counts in level_counts.values()
    ]
    min_level = map_from_arrays(lit(list(level_counts)), lit(min_levels))[col("lang")]
    retained_ngram = when(col("level") >= min_level, struct("gram", "count"))
    ngrams = (
        counts_df.groupBy(
            "lang", "order", substr("gram", lit(1), byte_length - _SYMBOL_BYTES)
        )
        .agg(F.sum("count").alias("total"), collect_list(retained_ngram).alias("kept"))
        .select("lang", "order", "total", inline("kept"))
        .toArrow()
        .sort_by("gram")
    )
    return {
        lang: CharacterModel(
            ngrams.filter(pc.field("lang") == lang),
            {
                n: _estimate_discount(
                    order_counts[lang, n, 0], order_counts[lang, n, 1]
                )
                for n in range(1, order + 1)
            },
        )
        for lang in sorted(pc.unique(ngrams["lang"]).to_pylist())
    }
