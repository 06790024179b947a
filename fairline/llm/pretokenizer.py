r"""Vectorized pre-tokenization for byte-level BPE, without a regex engine.

Texts are split into pieces equivalent to the matches of::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the required lookahead. Each class
defines a transition function of a small finite-state automaton. Function composition is
associative, so a parallel prefix scan computes the state before every code point at once.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow.compute as pc

from fairline.llm.arrays import all_characters, decode_code_points

# Character classes. LAST_* is whitespace followed by non-whitespace. QUOTE_n is an apostrophe that
# starts an n-letter contraction.
CLASSES = OTHER, LETTER, NUMBER, QUOTE_1, QUOTE_2, BLANK, LAST_BLANK, LAST_SPACE = (
    range(8)
)
# Automaton states. AFTER_SPACE follows a space that prefixes the next piece. OWES_n expects n more
# letters of a contraction.
STATES = (
    FRESH,
    IN_OTHERS,
    IN_LETTERS,
    IN_NUMBERS,
    IN_BLANKS,
    AFTER_SPACE,
    OWES_1,
    OWES_2,
) = range(8)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of ``char_class`` and whether it starts a piece."""
    if state in (OWES_1, OWES_2) and char_class == LETTER:
        return (FRESH if state == OWES_1 else OWES_1), False
    if char_class == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (AFTER_SPACE if char_class == LAST_SPACE else FRESH), True
    if char_class in (QUOTE_1, QUOTE_2) and state not in (IN_OTHERS, AFTER_SPACE):
        return (OWES_1 if char_class == QUOTE_1 else OWES_2), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(char_class, IN_OTHERS)
    return next_state, state not in (next_state, AFTER_SPACE)


@dataclass(frozen=True)
class Pretokenizer:
    """Table-driven automaton. Transition functions have integer ids, so composition is a lookup."""

    class_of: np.ndarray
    function_of: np.ndarray
    restart_of: np.ndarray
    composed: np.ndarray
    state_after: np.ndarray
    opens: np.ndarray

    def piece_starts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each piece's starting byte offset in UTF-8 texts delimited by ``text_offsets``."""
        code_points, byte_offsets = decode_code_points(data)
        char_offsets = np.searchsorted(byte_offsets, text_offsets)
        text_starts = char_offsets[char_offsets < len(code_points)]
        char_classes = self._classify(code_points, char_offsets)
        transitions = self.function_of.take(char_classes)
        transitions[text_starts] = self.restart_of[char_classes[text_starts]]
        prev_states = np.roll(self.state_after.take(self._scan(transitions)), 1)
        prev_states[text_starts] = FRESH
        return byte_offsets[self.opens.take(prev_states * len(CLASSES) + char_classes)]

    def _classify(
        self, code_points: np.ndarray, char_offsets: np.ndarray
    ) -> np.ndarray:
        char_classes = self.class_of.take(code_points)
        is_whitespace = char_classes == BLANK
        is_non_whitespace = np.append(~is_whitespace, False)
        is_non_whitespace[char_offsets] = False
        last_whitespace = np.flatnonzero(is_whitespace & is_non_whitespace[1:])
        char_classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LAST_SPACE, LAST_BLANK
        )

        quotes = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            char_offsets[np.searchsorted(char_offsets, quotes, "right")] - quotes - 1
        )
        for suffix in CONTRACTIONS:
            is_match = remaining_chars >= len(suffix)
            for offset, letter in enumerate(suffix, 1):
                is_match &= code_points.take(quotes + offset, mode="clip") == ord(
                    letter
                )
            char_classes[quotes[is_match]] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix with a pairwise inclusive scan, in O(n) work and O(log n) depth."""
        if len(transitions) < 2:
            return transitions
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(self._then(transitions[:-1:2], transitions[1::2]))
        prefixes[2::2] = self._then(prefixes[1:-1:2], transitions[2::2])
        return prefixes

    def _then(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first * len(self.composed) + second)


@cache
def pretokenizer() -> Pretokenizer:
    """Build the lookup tables once; the cached instance is serialized with the tasks."""
    characters = all_characters()
    class_of = np.full(len(characters), OTHER, np.uint8)
    class_of[np.asarray(pc.utf8_is_alpha(characters))] = LETTER
    class_of[np.asarray(pc.utf8_is_numeric(characters))] = NUMBER
    class_of[list(WHITE_SPACE)] = BLANK

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = [
        tuple(_transition(state, char_class)[0] for state in STATES)
        for char_class in CLASSES
    ]
    restarts = [(transition[FRESH],) * len(STATES) for transition in transitions]
    closure = {*transitions, *restarts}
    while (
        new_functions := {
            compose(first, transition)
            for first in closure
            for transition in transitions
        }
        - closure
    ):
        closure |= new_functions
    function_ids = {function: i for i, function in enumerate(sorted(closure))}
    return Pretokenizer(
        class_of=class_of,
        function_of=np.array(
            [function_ids[transition] for transition in transitions], np.uint16
        ),
        restart_of=np.array([function_ids[restart] for restart in restarts], np.uint16),
        composed=np.array(
            [[function_ids[compose(f, g)] for g in function_ids] for f in function_ids],
            np.uint16,
        ),
        state_after=np.array([function[FRESH] for function in function_ids], np.uint8),
        opens=np.array(
            [
                [_transition(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        ),
    )
