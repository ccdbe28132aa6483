"""Batches of texts in a contiguous byte buffer, with word tokenization and UTF-8 decoding."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import (
    to_binary_array,
    split_by_weight,
    from_binary_array,
    lengths_to_offsets,
    find_true_runs,
)

MAX_SLICE_BYTES = 2**20
ROW_BYTES = 16

OTHER, LETTER, NUMBER, WHITE_SPACE = range(4)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_ASCII_LOWER_CASE = bytes(range(256)).lower()


def slice_by_bytes(texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> list[slice]:
    """Split rows into slices of at most ``max_bytes``, not counting each slice's last text."""
    return split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, max_bytes
    )


@dataclass(frozen=True)
class DecodedCharacters:
    """Code points, with each text's offset into them and each code point's byte offset."""

    points: np.ndarray
    offsets: np.ndarray
    byte_offsets: np.ndarray


@dataclass(frozen=True)
class TokenizedWords:
    """Dictionary-encoded words: the vocabulary, each token's ID and each text's token offset."""

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one byte buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    offsets: np.ndarray
    data: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array. Nulls are treated as empty texts."""
        return cls(*from_binary_array(texts, np.uint8))

    def characters(self) -> DecodedCharacters:
        """Decode the texts, which must be valid UTF-8."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_offsets = np.append(
            np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data)
        )
        return DecodedCharacters(
            code_points, np.searchsorted(byte_offsets, self.offsets), byte_offsets
        )

    def words(self, separators: bytes) -> TokenizedWords:
        """Split the texts into words on any byte in ``separators``, lowercasing ASCII letters."""
        raw = self.data.tobytes()
        in_word = raw.translate(bytes(byte not in separators for byte in range(256)))
        starts, ends = find_true_runs(np.frombuffer(in_word, bool), self.offsets)
        word_bytes = np.frombuffer(
            raw.translate(_ASCII_LOWER_CASE, separators), np.uint8
        )
        words = to_binary_array(
            lengths_to_offsets(ends - starts), word_bytes
        ).dictionary_encode()
        offsets = np.searchsorted(starts, self.offsets)
        return TokenizedWords(words.dictionary, words.indices.to_numpy(), offsets)


def all_unicode_characters() -> pa.Array:
    """Return one string per code point, in order, with surrogates replaced by a question mark."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = ord("?")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    byte_offsets = Texts(np.array([0, len(data)]), data).characters().byte_offsets
    return to_binary_array(byte_offsets, data).cast(pa.string())


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to Unicode class: letter, number, whitespace or other."""
    characters = all_unicode_characters()
    classes = np.full(len(characters), OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    classes[_WHITE_SPACE] = WHITE_SPACE
    return classes
