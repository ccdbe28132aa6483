"""Compute the set of word shingles in each text as 64-bit hashes."""

import numpy as np
import pyarrow as pa

from wardlight.llm.arrays import (
    expand_ranges,
    from_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
    segment_sums,
)
from wardlight.llm.texts import Texts

_ASCII_WHITE_SPACE = b" \t\n\v\f\r"


def _hash_words(words: pa.Array) -> np.ndarray:
    offsets, data = from_binary_array(words, np.uint8)
    positions = expand_ranges(np.ones(len(words), np.int64), np.diff(offsets))
    return segment_sums(
        mix64((positions << 8 | data).view(np.uint64)), offsets, np.uint64
    )


def compute_shingle_sets(
    texts: Texts, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted hashes of each text's distinct word shingles.

    A text with fewer than ``shingle_size`` words yields one shingle containing all of them. A text
    with no words yields none.
    """
    words = texts.words(_ASCII_WHITE_SPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still forms a full shingle.
    starts = words.offsets[:-1] + np.arange(len(word_counts)) * shingle_size
    padded = np.zeros(
        len(words.numbers) + (len(word_counts) + 1) * shingle_size, np.uint64
    )
    padded[expand_ranges(starts, word_counts)] = _hash_words(words.vocabulary)[
        words.numbers
    ]
    hashes = padded[:-shingle_size]
    for shift in range(1, shingle_size):
        hashes = mix64(hashes) + padded[shift : shift - shingle_size]
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    hashes = mix64(hashes[expand_ranges(starts, shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct_mask = run_start_mask(offsets_to_segment_ids(offsets), hashes)
    return (
        lengths_to_offsets(segment_sums(distinct_mask, offsets)),
        hashes[distinct_mask],
    )
