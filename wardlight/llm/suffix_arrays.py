"""Suffix array and longest common prefix (LCP) array construction for byte arrays, in NumPy."""

import numpy as np

from wardlight.llm.arrays import run_start_mask

_WORD_BYTES = 8
_LANE_LENGTH = 64


def read_uint64_words(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes at each offset as a uint64, zero-padding past the end of ``data``."""
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def _sort_by_keys(
    keys: np.ndarray, positions: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by ``keys``, packed into one int64 for speed if two ranks and a position fit."""
    if 3 * bits > 63:
        order = np.argsort(keys)
        return keys[order], positions[order]
    keys <<= bits
    keys |= positions
    keys.sort()
    positions = keys & (2**bits - 1)
    keys >>= bits
    return keys, positions


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes are first sorted by their leading bytes. A group still tied after ``depth`` bytes is
    sorted by the ranks at offset ``depth``, which doubles the depth. Singleton groups are already
    sorted and are skipped in later rounds.
    """
    size = len(data)
    bits = (size + _WORD_BYTES).bit_length()
    depth = (63 - bits) // 8
    # A rank is the first slot of a group. Padding has the lowest ranks, so shorter suffixes sort first.
    ranks = np.arange(size + _WORD_BYTES, dtype=np.int32)[::-1].copy()
    slots = np.arange(_WORD_BYTES, size + _WORD_BYTES, dtype=np.int32)
    positions = np.arange(size)
    keys = (read_uint64_words(data, ">") >> (64 - 8 * depth)).view(np.int64)
    while len(slots):
        keys, positions = _sort_by_keys(keys, positions, bits)
        is_group_start = run_start_mask(keys)
        ranks[positions] = group_ranks = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, positions = slots[tied], positions[tied]
        keys = group_ranks[tied].astype(np.int64) << bits | ranks[depth:][positions]
        depth *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[ranks[:size] - _WORD_BYTES] = np.arange(size)
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``limit`` bytes.

    Uses Kasai's algorithm: in text order the LCP drops by at most one per suffix, so each
    comparison resumes where the last one stopped. For vectorization, the text is split into short
    lanes that are processed in lockstep.
    """
    size, words = len(data), read_uint64_words(data)
    num_lanes = -(-size // _LANE_LENGTH)
    predecessors = np.full(num_lanes * _LANE_LENGTH, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    lcp_by_step = np.empty((_LANE_LENGTH, num_lanes), np.min_scalar_type(limit))
    lengths = np.zeros(num_lanes, np.int64)
    for step in range(_LANE_LENGTH):
        positions = np.arange(step, len(predecessors), _LANE_LENGTH)
        prev_positions = predecessors[step::_LANE_LENGTH].astype(np.int64)
        max_lengths = np.clip(size - np.maximum(positions, prev_positions), 0, limit)
        lengths = np.maximum(lengths - 1, 0)
        active = np.flatnonzero(lengths < max_lengths)
        while len(active):
            matched = lengths[active]
            diff_bits = (
                words[positions[active] + matched]
                ^ words[prev_positions[active] + matched]
            )
            lengths[active] = matched + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            active = active[diff_bits == 0]
            active = active[lengths[active] < max_lengths[active]]
        lcp_by_step[step] = lengths = np.minimum(lengths, max_lengths)
    return lcp_by_step.T.ravel()[suffixes]
