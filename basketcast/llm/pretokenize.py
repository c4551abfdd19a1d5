r"""Vectorized pre-tokenization for byte-level BPE, using array operations instead of a regex engine.

Texts are split into the pieces that BPE merges independently, which are the matches of
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
With the pattern's lookahead encoded in the character classes, an eight-state finite state machine finds them. Each
class defines a transition function, and function composition is associative, so the state after every character can
be computed by a prefix scan in a few array operations.
"""

from typing import NamedTuple

import numpy as np

from basketcast.llm.characters import (
    N_CODE_POINTS,
    CharacterArray,
    letter_table,
    number_table,
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = [*map(ord, "\t\n\v\f\r \x85\xa0     　"), *range(0x2000, 0x200B)]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes. The last whitespace before other text and the apostrophe of a contraction have their own classes.
N_CLASSES = 8
(
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LAST_SPACE,
    LAST_BLANK,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = range(N_CLASSES)

# States, named after what can extend the current piece.
N_STATES = 8
NOTHING, LETTERS, NUMBERS, OTHERS, BLANKS, ANY_RUN, ONE_LETTER, TWO_LETTERS = range(
    N_STATES
)


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of ``char_class`` and whether that character starts a new piece."""
    if char_class == LETTER and state in (ONE_LETTER, TWO_LETTERS):
        return (NOTHING if state == ONE_LETTER else ONE_LETTER), False
    if char_class in (SHORT_CONTRACTION, LONG_CONTRACTION) and state not in (
        OTHERS,
        ANY_RUN,
    ):
        return (ONE_LETTER if char_class == SHORT_CONTRACTION else TWO_LETTERS), True
    if char_class in (LAST_SPACE, LAST_BLANK):
        return (ANY_RUN if char_class == LAST_SPACE else NOTHING), True
    if char_class == BLANK:
        return BLANKS, state != BLANKS
    run_state = {LETTER: LETTERS, NUMBER: NUMBERS}.get(char_class, OTHERS)
    return run_state, state not in (run_state, ANY_RUN)


class Splitter(NamedTuple):
    """Lookup tables for the prefix scan. Transition ids list the classes first, then their start-of-text variants."""

    class_of: np.ndarray
    composed: np.ndarray
    settled_state: np.ndarray
    starts_piece: np.ndarray

    @classmethod
    def build(cls) -> "Splitter":
        """Build the lookup tables from the Unicode properties and the state machine."""
        class_of = np.full(N_CODE_POINTS, OTHER, np.uint8)
        class_of[letter_table()], class_of[number_table()], class_of[WHITE_SPACE] = (
            LETTER,
            NUMBER,
            BLANK,
        )
        step_table = np.array(
            [
                [_step(state, char_class) for state in range(N_STATES)]
                for char_class in range(N_CLASSES)
            ],
            np.uint8,
        )
        transitions = [tuple(row) for row in step_table[:, :, 0].tolist()]
        transitions += [(transition[NOTHING],) * N_STATES for transition in transitions]
        while True:
            compositions = [
                tuple(second[state] for state in first)
                for first in transitions
                for second in transitions
            ]
            if not (new_transitions := sorted(set(compositions) - set(transitions))):
                break
            transitions += new_transitions
        composed = np.array(
            [transitions.index(composition) for composition in compositions], np.uint16
        )
        settled_state = np.array(
            [
                transition[0] if len(set(transition)) == 1 else N_STATES
                for transition in transitions
            ],
            np.uint8,
        )
        return cls(
            class_of, composed, settled_state, step_table[:, :, 1].astype(bool).ravel()
        )

    def piece_starts(self, characters: CharacterArray) -> np.ndarray:
        """Return the indices of the characters that start a piece."""
        n_characters = len(characters.codes)
        is_text_start = np.zeros(n_characters + 2, bool)
        is_text_start[characters.text_offsets] = True
        classes = self._classes(characters.codes, is_text_start)
        text_starts = np.flatnonzero(is_text_start[:n_characters])
        transitions = classes.astype(np.uint16)
        transitions[text_starts] += N_CLASSES
        previous_states = np.roll(self._states_after(transitions), 1)
        previous_states[text_starts] = NOTHING
        return np.flatnonzero(
            self.starts_piece.take(classes * N_STATES + previous_states)
        )

    def _classes(self, codes: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        classes = self.class_of.take(codes)
        is_blank = classes == BLANK
        last_blanks = np.flatnonzero(
            is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1 : len(codes)]
        )
        classes[last_blanks] = np.where(
            codes[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(codes == ord("'"))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[codes[matches + offset] == ord(letter)]
            classes[matches] = (
                SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION
            )
        return classes

    def _states_after(self, transitions: np.ndarray) -> np.ndarray:
        """Compute the state after each character with a recursive-doubling prefix scan.

        A position is resolved and drops out of the scan once its composed transition is a constant function.
        """
        n_transitions, stride = len(self.settled_state), 1
        # Very few positions are resolved in the first iterations, so run those over the whole array.
        while stride < 4:
            transitions[stride:] = self.composed.take(
                transitions[:-stride] * n_transitions + transitions[stride:]
            )
            stride *= 2
        states = self.settled_state.take(transitions)
        pending = np.flatnonzero(states == N_STATES)
        while len(pending):
            transitions[pending] = self.composed.take(
                transitions[pending - stride] * n_transitions + transitions[pending]
            )
            states[pending] = self.settled_state.take(transitions[pending])
            pending = pending[states[pending] == N_STATES]
            stride = 2 * stride
        return states
