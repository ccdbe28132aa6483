r"""Vectorized pre-tokenization for byte pair encoding (BPE), without a regular expression.

The pre-tokens are the matches of the standard byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With its lookahead encoded in the character classes, the pattern is an eight-state finite automaton.
Each character then defines a state transition function. Function composition is associative, so a
prefix scan computes the state at every character using only array operations.
"""

from functools import cache

import numpy as np
import pyarrow as pa

from wardlight.llm.arrays import to_binary_array
from wardlight.llm.texts import (
    OTHER,
    WHITE_SPACE,
    DecodedCharacters,
    Texts,
    character_classes,
)

# Input symbols beyond the four character classes: a space or other whitespace directly before a
# non-whitespace character, and an apostrophe that starts a one-letter or two-letter contraction.
_LAST_SPACE, _LAST_WHITE_SPACE, _SHORT_CONTRACTION, _LONG_CONTRACTION = range(4, 8)

# Additional states. States 0-3 mean "inside a run of the character class with that ID".
_AFTER_SPACE, _CLOSED, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)

_STATES = _SYMBOLS = range(8)


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether this character starts a pre-token."""
    if state == _TWO_TO_GO:
        return _ONE_TO_GO, False
    if state == _ONE_TO_GO:
        return _CLOSED, False
    if symbol in (_SHORT_CONTRACTION, _LONG_CONTRACTION):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (_ONE_TO_GO if symbol == _SHORT_CONTRACTION else _TWO_TO_GO), True
    if symbol == _LAST_SPACE:
        return _AFTER_SPACE, True
    if symbol == _LAST_WHITE_SPACE:
        return _CLOSED, True
    return symbol, state not in (symbol, _AFTER_SPACE)


class _Automaton:
    """The transition functions and their few hundred compositions, with a composition table.

    Function ``n`` is the transition for symbol ``n``. The next ID after the symbols is ``restart``,
    which resets the state at the start of a text.
    """

    def __init__(self):
        transitions = [
            tuple(_transition(state, symbol)[0] for state in _STATES)
            for symbol in _SYMBOLS
        ]
        transitions.append((_CLOSED,) * len(_STATES))
        functions = list(transitions)
        for function in functions:
            composed = {
                tuple(transition[state] for state in function)
                for transition in transitions
            }
            functions.extend(sorted(composed.difference(functions)))
        table = np.array(functions, np.uint8)
        self.restart = np.uint16(len(_SYMBOLS))
        self.outcomes = table[:, _CLOSED].copy()
        self.opens = np.array(
            [_transition(state, symbol)[1] for state in _STATES for symbol in _SYMBOLS]
        )
        # Pack each function's eight output states into one integer to use as its lookup key.
        keys = table.view(np.uint64).ravel()
        composed_keys = np.ascontiguousarray(table[:, table].swapaxes(0, 1)).view(
            np.uint64
        )[..., 0]
        sort_order = np.argsort(keys)
        self._products = sort_order[
            np.searchsorted(keys[sort_order], composed_keys)
        ].astype(np.uint16)

    def compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._products.take(first.astype(np.intp) * len(self._products) + second)

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute the composition of each prefix, in linear work and logarithmic depth."""
        prefixes = functions.copy()
        if len(functions) > 1:
            prefixes[1::2] = self.scan(self.compose(functions[:-1:2], functions[1::2]))
            prefixes[2::2] = self.compose(prefixes[1:-1:2], functions[2::2])
        return prefixes


_get_automaton = cache(_Automaton)


def _classify_characters(characters: DecodedCharacters) -> np.ndarray:
    """Map each character to an input symbol, using its class and lookahead within the same text."""
    code_points = characters.points
    text_ends = characters.offsets[1:]
    symbols = character_classes().take(code_points)
    is_whitespace = symbols == WHITE_SPACE
    is_last_whitespace = np.append(is_whitespace[:-1] & ~is_whitespace[1:], False)
    is_last_whitespace[text_ends - 1] = False
    last_indices = np.flatnonzero(is_last_whitespace)
    symbols[last_indices] = np.where(
        code_points[last_indices] == ord(" "), _LAST_SPACE, _LAST_WHITE_SPACE
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    remaining_chars = (
        text_ends[np.searchsorted(text_ends, apostrophes, "right")] - apostrophes
    )
    for suffix in ("s", "t", "re", "ve", "m", "ll", "d"):
        is_match = remaining_chars > len(suffix)
        for offset, letter in enumerate(suffix, 1):
            is_match &= code_points.take(apostrophes + offset, mode="clip") == ord(
                letter
            )
        symbols[apostrophes[is_match]] = (
            _SHORT_CONTRACTION if len(suffix) == 1 else _LONG_CONTRACTION
        )
    return symbols


def slice_offsets(texts: Texts) -> np.ndarray:
    """Return the starting byte offset of each pre-token, followed by the end of the last one."""
    characters = texts.characters()
    automaton = _get_automaton()
    symbols = _classify_characters(characters)
    text_starts = characters.offsets[characters.offsets < len(symbols)]
    functions = symbols.astype(np.uint16)
    functions[text_starts] = automaton.compose(automaton.restart, symbols[text_starts])
    prev_states = np.roll(automaton.outcomes.take(automaton.scan(functions)), 1)
    prev_states[text_starts] = _CLOSED
    starts_pretoken = automaton.opens.take(prev_states * len(_SYMBOLS) + symbols)
    return characters.byte_offsets[np.flatnonzero(np.append(starts_pretoken, True))]


def pretokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the pre-tokens of all texts and the index of each text's first pre-token."""
    flat_texts = Texts.of(texts)
    offsets = slice_offsets(flat_texts)
    pretokens = to_binary_array(offsets, flat_texts.data).dictionary_encode()
    return pretokens, np.searchsorted(offsets, flat_texts.offsets)
