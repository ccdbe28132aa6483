"""Byte pair encoding (BPE) merges within a pre-token, with a cache for frequent pre-tokens."""

from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import islice

PairRanks = dict[tuple[bytes, bytes], int]

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def merge_pairs(pretoken: bytes, ranks: PairRanks) -> tuple[int, list[bytes | None]]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no ranked pair remains.

    Symbols are stored in a linked list and candidate pairs in a heap, so n bytes take O(n log n).
    Returns the number of merges and, for each byte offset, the symbol that starts there or None.
    """
    symbols = [_SINGLE_BYTES[byte] for byte in pretoken]
    pairs = enumerate(zip(symbols, symbols[1:]))
    heap = [(ranks[pair], left, pair) for left, pair in pairs if pair in ranks]
    heapify(heap)
    # One sentinel terminates both ends of the list: it follows the last symbol and is at index -1.
    symbols.append(None)
    next_indices = list(range(1, len(symbols)))
    prev_indices = list(range(-1, len(pretoken)))
    num_merges = 0
    while heap:
        _, left, pair = heappop(heap)
        right = next_indices[left]
        if (symbols[left], symbols[right]) != pair:
            continue
        num_merges += 1
        symbols[left] = merged = pair[0] + pair[1]
        symbols[right] = None
        before = prev_indices[left]
        after = next_indices[right]
        next_indices[left], prev_indices[after] = after, left
        if (pair := (symbols[before], merged)) in ranks:
            heappush(heap, (ranks[pair], before, pair))
        if (pair := (merged, symbols[after])) in ranks:
            heappush(heap, (ranks[pair], left, pair))
    return num_merges, symbols


class SliceCache(dict):
    """A bounded cache of ``compute`` results for short pre-tokens.

    When full, it evicts the newer half. Frequent pre-tokens tend to appear early and stay cached.
    """

    MAX_ENTRIES = 300_000
    MAX_SLICE_BYTES = 64

    def __init__(self, compute: Callable[[bytes], object]):
        super().__init__()
        self._compute = compute

    def __missing__(self, pretoken: bytes):
        result = self._compute(pretoken)
        if len(pretoken) <= self.MAX_SLICE_BYTES:
            if len(self) >= self.MAX_ENTRIES:
                for key in list(islice(self, self.MAX_ENTRIES // 2, None)):
                    del self[key]
            self[pretoken] = result
        return result

    def get_all(self, pretokens: list[bytes]) -> list:
        return list(map(self.__getitem__, pretokens))
