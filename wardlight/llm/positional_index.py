"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document. Each row is a segment holding the postings for a few megabytes
of text, so posting lists stay bounded even for common terms and searches need no shuffle. Build
the index once, store it as Parquet, and reuse it for each new benchmark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlight.llm.arrays import split_by_weight, expand_ranges, lengths_to_offsets
from wardlight.llm.shards import map_shards
from wardlight.llm.texts import Texts

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SEGMENT_SCHEMA = (
    "n_words array<int>, terms array<binary>, counts array<int>, positions binary"
)
_CANDIDATE_BATCH_SIZE = 2**18
_SENTINEL_POSITION = np.int64(2**40)


def _build_postings(_, texts: Texts) -> dict:
    words = texts.words(SEPARATORS)
    sorted_postings = np.sort(
        words.numbers.astype(np.int64) << 32 | np.arange(len(words.numbers))
    )
    return {
        "n_words": np.diff(words.offsets),
        "terms": words.vocabulary,
        "counts": np.bincount(words.numbers, minlength=len(words.vocabulary)),
        "positions": sorted_postings.astype("<u4").tobytes(),
    }


def build_index(docs_df: DataFrame, segment_bytes: int = 8 * 2**20) -> DataFrame:
    """Index every word in ``docs_df``, returning one row per segment. Null texts have no words.

    ``positions`` holds the concatenated posting lists of ``terms``, and ``counts`` holds their
    lengths. Positions are word offsets from the start of the segment.
    """
    return map_shards(docs_df, _build_postings, _SEGMENT_SCHEMA, segment_bytes)


class Phrases:
    """All ``length``-word n-grams in a batch of texts. A shorter, non-empty text is one phrase."""

    def __init__(self, texts: pa.Array, length: int):
        words = Texts.of(texts).words(SEPARATORS)
        word_counts = np.diff(words.offsets)
        phrase_counts = np.where(
            word_counts > 0, np.maximum(word_counts - length + 1, 1), 0
        )
        self.vocabulary = words.vocabulary
        self._words = words.numbers
        self._sources = np.repeat(np.arange(len(word_counts)), phrase_counts)
        self._starts = expand_ranges(words.offsets[:-1], phrase_counts)
        self._lengths = np.minimum(word_counts, length)[self._sources]

    def by_length(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each phrase length, yield the source text index and term IDs of each phrase."""
        for length in np.flatnonzero(np.bincount(self._lengths)):
            mask = self._lengths == length
            yield self._sources[mask], self._words[
                self._starts[mask, None] + np.arange(length)
            ]


class IndexSegment:
    """A searchable view of one index row."""

    def __init__(self, row: dict):
        self.offsets = lengths_to_offsets(row["n_words"].to_numpy())
        self._terms = row["terms"]
        # The extra last entry represents all out-of-vocabulary terms.
        self._counts = np.append(row["counts"].to_numpy(), 0)
        self._first_postings = lengths_to_offsets(self._counts)
        self._positions = np.frombuffer(row["positions"], "<u4")
        keys = (
            np.repeat(np.arange(len(self._counts)) * _SENTINEL_POSITION, self._counts)
            + self._positions
        )
        self._keys = np.concatenate(
            [[-_SENTINEL_POSITION], keys, [len(self._counts) * _SENTINEL_POSITION]]
        )

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first posting at or after a position, or a very large value."""
        return (
            self._keys[
                np.searchsorted(self._keys, terms * _SENTINEL_POSITION + positions)
            ]
            - terms * _SENTINEL_POSITION
        )

    def _previous(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's last posting before a position, or a large negative value."""
        return (
            self._keys[
                np.searchsorted(self._keys, terms * _SENTINEL_POSITION + positions) - 1
            ]
            - terms * _SENTINEL_POSITION
        )

    def _intersect(self, terms: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase IDs and starts where each term is within ``slop`` of its expected position.

        Each posting list is shifted by its term's offset in the phrase. The rarest term generates
        the candidates, and the other lists are only probed, in order of increasing frequency.
        """
        term_offsets = np.argsort(self._counts[terms], axis=1)
        sorted_terms = np.take_along_axis(terms, term_offsets, axis=1)
        counts = self._counts[sorted_terms[:, 0]]
        phrase_ids = np.repeat(np.arange(len(terms)), counts)
        postings = self._positions[
            expand_ranges(self._first_postings[sorted_terms[:, 0]], counts)
        ]
        starts = postings - term_offsets[phrase_ids, 0]
        for rank in range(1, terms.shape[1]):
            expected = starts + term_offsets[phrase_ids, rank]
            within_slop = (
                self._next(sorted_terms[phrase_ids, rank], expected - slop)
                <= expected + slop
            )
            phrase_ids = phrase_ids[within_slop]
            starts = starts[within_slop]
        return phrase_ids, starts

    def _tighten(
        self, terms: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the first minimal span at or after each start with the phrase's terms in order."""
        ends = starts
        for column in terms.T:
            ends = np.minimum(self._next(column, ends), self.offsets[-1]) + 1
        starts = ends
        for column in terms.T[::-1]:
            starts = np.maximum(self._previous(column, starts), 0)
        return starts, ends

    def search(self, phrases: Phrases, slop: int) -> Iterator[np.ndarray]:
        """Yield matches as rows of (source text, document, start, end), with in-document offsets.

        A match contains the phrase's words in order, with at most ``slop`` other words among them,
        and contains no shorter match of the same phrase. The output may include duplicates.
        """
        segment_term_ids = (
            pc.index_in(phrases.vocabulary, self._terms)
            .fill_null(len(self._terms))
            .to_numpy()
        )
        for source_ids, word_ids in phrases.by_length():
            for batch in split_by_weight(
                self._counts[segment_term_ids[word_ids]].min(axis=1),
                _CANDIDATE_BATCH_SIZE,
            ):
                terms = segment_term_ids[word_ids[batch]]
                phrase_ids, latest_starts = self._intersect(terms, slop)
                for shift in range(slop + 1):
                    starts, ends = self._tighten(
                        terms[phrase_ids], latest_starts - shift
                    )
                    doc_indices = np.searchsorted(self.offsets, starts, "right") - 1
                    doc_starts = self.offsets[doc_indices]
                    doc_ends = self.offsets[doc_indices + 1]
                    is_match = (ends <= doc_ends) & (
                        ends - starts <= terms.shape[1] + slop
                    )
                    columns = [
                        source_ids[batch][phrase_ids],
                        doc_indices,
                        starts - doc_starts,
                        ends - doc_starts,
                    ]
                    yield np.column_stack(columns)[is_match]
