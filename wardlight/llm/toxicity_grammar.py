"""Pattern grammar for abusive clauses, composed from five small finite-state transducers.

A lexicon maps words to symbols. The transducers then detect negation and reported speech, identify
targeted insults, and match threats made up of individually harmless words.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.llm.arrays import to_binary_array, lengths_to_offsets
from wardlight.llm.texts import LETTER, NUMBER, Texts, character_classes
from wardlight.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    WORD = auto()
    STOP = auto()
    QUOTE = auto()
    REPORT = auto()
    NEGATION = auto()
    TARGET = auto()
    INTENT = auto()
    VIOLENCE = auto()
    INSULT = auto()
    MATCHED_INSULT = auto()
    MATCHED_THREAT = auto()


class Context(IntFlag):
    """Context flags, each of which scales a match's weight by a factor."""

    REPORTED = auto()
    NEGATED = auto()
    AIMED = auto()
    WITHOUT_INTENT = auto()


# English word lists for each symbol. Insults in other languages are learned from labels.
WORDS_BY_SYMBOL = {
    Symbol.REPORT: "said says say told tells wrote writes called calls claimed shouted quoted",
    Symbol.NEGATION: "not no never nobody isn't aren't wasn't weren't don't won't wouldn't",
    Symbol.TARGET: "you you're your yourself u he he's him she she's her they they're them",
    Symbol.INTENT: "will i'll we'll gonna going go should must want wanna let's",
    Symbol.VIOLENCE: "kill murder hurt stab shoot strangle punch torture",
    Symbol.INSULT: (
        "asshole bastard bitch clown creep cretin disgusting dumb dumbass fool idiot idiots "
        "imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin "
        "worthless"
    ),
}
STEM_LENGTHS = range(3, 9)
STEM_WILDCARD = "*"

_STOPS = ".!?;\n。！？"
_QUOTES = '"“”„«»'
_APOSTROPHES = "'’"
_IGNORED, _IN_WORD, _ON_ITS_OWN = range(3)
_NEGATION_REACH = 3
_TARGET_REACH = 5
_INTENT_REACH = 3
_VICTIM_REACH = 2
_QUOTE_REACH = 12


def _reported_speech_transition(state: tuple[bool, int], symbol: Symbol) -> Arc:
    """Flag tokens as reported speech after a reporting verb or shortly after an opening quote."""
    is_reported, quote_reach = state
    if symbol == Symbol.QUOTE:
        return Arc(
            (is_reported and not quote_reach, 0 if quote_reach else _QUOTE_REACH),
            Symbol.WORD,
        )
    if symbol == Symbol.REPORT:
        return Arc((True, quote_reach), Symbol.WORD)
    return Arc(
        (is_reported, max(quote_reach - 1, 0)),
        symbol,
        Context.REPORTED if any(state) else 0,
    )


def _negation_transition(reach: int, symbol: Symbol) -> Arc:
    """Flag the next few tokens after a negation. Intent and violence words do not reduce ``reach``."""
    if symbol == Symbol.NEGATION:
        return Arc(_NEGATION_REACH, Symbol.WORD)
    consumes_reach = symbol not in (Symbol.INTENT, Symbol.VIOLENCE)
    return Arc(max(reach - consumes_reach, 0), symbol, Context.NEGATED if reach else 0)


def _target_transition(reach: int, symbol: Symbol) -> Arc:
    """Flag an insult as targeted if it closely follows a reference to a person."""
    if symbol == Symbol.TARGET:
        return Arc(_TARGET_REACH, symbol)
    return Arc(
        max(reach - 1, 0),
        symbol,
        Context.AIMED if reach and symbol == Symbol.INSULT else 0,
    )


def _insult_transition(state: None, symbol: Symbol) -> Arc:
    return Arc(state, Symbol.MATCHED_INSULT if symbol == Symbol.INSULT else symbol)


def _threat_transition(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Match a threat: a violent verb followed by a target, usually preceded by an intent word."""
    intent_reach, victim_reach = state
    if symbol == Symbol.INTENT:
        return Arc((_INTENT_REACH, 0), Symbol.WORD)
    if symbol == Symbol.VIOLENCE:
        return Arc((min(intent_reach, 1), _VICTIM_REACH), Symbol.WORD)
    if victim_reach and symbol == Symbol.TARGET:
        return Arc(
            (0, 0), Symbol.MATCHED_THREAT, 0 if intent_reach else Context.WITHOUT_INTENT
        )
    return Arc(
        (
            (intent_reach, victim_reach - 1)
            if victim_reach
            else (max(intent_reach - 1, 0), 0)
        ),
        symbol,
    )


@cache
def _build_transition_table() -> list[dict[int, Arc]]:
    transducers = [
        Transducer((False, 0), _reported_speech_transition),
        Transducer(0, _negation_transition),
        Transducer(0, _target_transition),
        Transducer(None, _insult_transition),
        Transducer((0, 0), _threat_transition),
    ]
    return reduce(Transducer.then, transducers).table(
        [symbol for symbol in Symbol if symbol <= Symbol.INSULT]
    )


@cache
def _build_character_classes() -> np.ndarray:
    classes = np.where(
        np.isin(character_classes(), (LETTER, NUMBER)), _IN_WORD, _IGNORED
    )
    classes[list(map(ord, _APOSTROPHES))] = _IN_WORD
    classes[list(map(ord, _STOPS + _QUOTES))] = _ON_ITS_OWN
    return classes.astype(np.uint8)


@dataclass(frozen=True)
class Tokens:
    """Word, clause delimiter and quote tokens, encoded as indices into a lowercase vocabulary.

    ``offsets`` holds the index of each text's first token, and ``starts`` holds each token's code
    point offset within its text.
    """

    vocabulary: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        packed = Texts.of(texts)
        characters = packed.characters()
        classes = _build_character_classes().take(characters.points)
        prev_in_word = np.append(False, classes == _IN_WORD)
        prev_in_word[characters.offsets] = False
        starts = np.flatnonzero(
            (classes == _ON_ITS_OWN) | (classes == _IN_WORD) & ~prev_in_word[:-1]
        )
        byte_widths = np.diff(characters.byte_offsets)
        in_token = classes != _IGNORED
        bounds = lengths_to_offsets(byte_widths * in_token)[
            np.append(starts, len(classes))
        ]
        tokens = to_binary_array(
            bounds, packed.data[np.repeat(in_token, byte_widths)]
        ).dictionary_encode()
        normalized = pc.replace_substring(tokens.dictionary.cast(pa.string()), "’", "'")
        offsets = np.searchsorted(starts, characters.offsets)
        starts -= np.repeat(characters.offsets[:-1], np.diff(offsets))
        vocabulary = pc.utf8_trim(pc.utf8_lower(normalized), "'")
        return cls(vocabulary, tokens.indices.to_numpy(), offsets, starts)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the vocabulary, then its stems of each length (null unless the word is longer)."""
        yield self.vocabulary
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            wildcard_stems = pc.binary_join_element_wise(stems, STEM_WILDCARD, "")
            yield pc.if_else(
                pc.greater(pc.utf8_length(self.vocabulary), length),
                wildcard_stems,
                None,
            )


class Match(NamedTuple):
    """A pattern match in the clause [start, end) of a text, with its lexicon entry and context."""

    text: int
    start: int
    end: int
    entry: int
    context: int


class Lexicon:
    """The model's weighted entries: the threat pattern, built-in insults and learned terms.

    A term is a word, or a stem with a trailing ``*``. Each word maps to the first matching entry.
    """

    THREAT = 0

    def __init__(self, learned_terms: Sequence[str] = ()):
        self.built_in = ["<threat>", *WORDS_BY_SYMBOL[Symbol.INSULT].split()]
        self.entries = list(dict.fromkeys([*self.built_in, *learned_terms]))
        symbol_by_token = {
            word: symbol
            for symbol, words in WORDS_BY_SYMBOL.items()
            for word in words.split()
        }
        symbol_by_token |= dict.fromkeys(_STOPS, Symbol.STOP) | dict.fromkeys(
            _QUOTES, Symbol.QUOTE
        )
        self._terms = pa.array(self.entries)
        self._known_words = pa.array(list(symbol_by_token))
        self._known_symbols = pa.array(map(int, symbol_by_token.values()))

    def _look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and lexicon entry index for each word in the vocabulary."""
        entries = pc.min_element_wise(
            *(pc.index_in(terms, self._terms) for terms in tokens.terms())
        )
        known_symbols = self._known_symbols.take(
            pc.index_in(tokens.vocabulary, self._known_words)
        )
        fallback_symbols = pc.if_else(
            entries.is_valid(), int(Symbol.INSULT), int(Symbol.WORD)
        )
        return (
            pc.coalesce(known_symbols, fallback_symbols).to_numpy(),
            entries.fill_null(0).to_numpy(),
        )

    def matches(self, texts: pa.Array) -> Iterator[Match]:
        """Yield grammar matches, in order, from each clause containing an insult or violent verb."""
        tokens = Tokens.of(texts)
        transitions = _build_transition_table()
        symbols, entries = self._look_up(tokens)
        symbols = symbols.astype(np.uint8).take(tokens.numbers)
        bounds = np.sort(
            np.append(tokens.offsets, np.flatnonzero(symbols == Symbol.STOP) + 1)
        )
        triggers = np.flatnonzero(
            (symbols == Symbol.INSULT) | (symbols == Symbol.VIOLENCE)
        )
        lengths = pc.utf8_length(tokens.vocabulary).to_numpy()
        for clause_index in dict.fromkeys(
            np.searchsorted(bounds, triggers, "right").tolist()
        ):
            token_start, token_end = bounds[
                clause_index - 1 : clause_index + 1
            ].tolist()
            text_index = int(np.searchsorted(tokens.offsets, token_start, "right")) - 1
            start = int(tokens.starts[token_start])
            end = int(
                tokens.starts[token_end - 1] + lengths[tokens.numbers[token_end - 1]]
            )
            state = 0
            for token_index, symbol in enumerate(
                symbols[token_start:token_end].tolist(), token_start
            ):
                state, output, context = transitions[state][symbol]
                if output == Symbol.MATCHED_THREAT:
                    yield Match(text_index, start, end, self.THREAT, int(context))
                elif output == Symbol.MATCHED_INSULT:
                    yield Match(
                        text_index,
                        start,
                        end,
                        int(entries[tokens.numbers[token_index]]),
                        int(context),
                    )
