"""The two deterministic finite-state transducers that a byte-level BPE tokenizer compiles to.

`PreTokenizer` implements the pre-tokenization regex and emits split points. `BpeTokenCounter`
implements the merges: it reads the bytes of a pre-token, and each transition emits a token count.
"""

from collections.abc import Sequence
from enum import IntEnum
from itertools import accumulate, pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# This byte never occurs in valid UTF-8, so it is safe to use as a text terminator.
END_BYTE = b"\xff"
MAX_STATES = 400_000

_CHUNK_SIZE = 64
_SPLIT_HERE = 1
_SPLIT_BEFORE_PREVIOUS = 2

# Character classes. The last four cover the contractions 's, 't, 'm, 'd, 're, 've and 'll.
_CharClass = IntEnum(
    "_Sign", "UNSEEN END SPACE BLANK DIGIT SYMBOL QUOTE LETTER STMD RV E L", start=0
)
_State = IntEnum(
    "_State",
    "START LETTERS DIGITS SYMBOLS SPACE BLANK RUN_TO_SPACE RUN_TO_BLANK QUOTE QUOTE_RV QUOTE_L",
    start=0,
)
_SPECIAL_CHAR_CLASSES = {
    " ": _CharClass.SPACE,
    "'": _CharClass.QUOTE,
    **dict.fromkeys("stmd", _CharClass.STMD),
    **dict.fromkeys("rv", _CharClass.RV),
    "e": _CharClass.E,
    "l": _CharClass.L,
}
_INITIAL_STATE_BY_CLASS = {
    _CharClass.END: _State.START,
    _CharClass.SPACE: _State.SPACE,
    _CharClass.BLANK: _State.BLANK,
    _CharClass.DIGIT: _State.DIGITS,
    _CharClass.SYMBOL: _State.SYMBOLS,
    _CharClass.QUOTE: _State.QUOTE,
}
_CONTRACTION_TRANSITIONS = {
    (_State.QUOTE, _CharClass.STMD): _State.START,
    (_State.QUOTE, _CharClass.RV): _State.QUOTE_RV,
    (_State.QUOTE, _CharClass.L): _State.QUOTE_L,
    (_State.QUOTE_RV, _CharClass.E): _State.START,
    (_State.QUOTE_L, _CharClass.L): _State.START,
}
# Fallback state and split flags for when a contraction fails to match or a whitespace run ends.
_FALLBACK_TRANSITIONS = {
    _State.QUOTE: (_State.SYMBOLS, 0),
    _State.QUOTE_RV: (_State.LETTERS, _SPLIT_BEFORE_PREVIOUS),
    _State.QUOTE_L: (_State.LETTERS, _SPLIT_BEFORE_PREVIOUS),
    _State.RUN_TO_SPACE: (_State.SPACE, _SPLIT_BEFORE_PREVIOUS),
    _State.RUN_TO_BLANK: (_State.BLANK, _SPLIT_BEFORE_PREVIOUS),
}
_WHITESPACE_STATES = (
    _State.SPACE,
    _State.BLANK,
    _State.RUN_TO_SPACE,
    _State.RUN_TO_BLANK,
)
_WHITESPACE_TRANSITIONS = {
    _CharClass.SPACE: (_State.RUN_TO_SPACE, 0),
    _CharClass.BLANK: (_State.RUN_TO_BLANK, 0),
    _CharClass.END: (_State.START, _SPLIT_HERE),
}


def _split_step(state: _State, char_class: _CharClass) -> tuple[_State, int]:
    """Return the pre-tokenizer's next state and the split flags emitted by the transition."""
    if (state, char_class) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, char_class], 0
    if state in _WHITESPACE_STATES and char_class in _WHITESPACE_TRANSITIONS:
        return _WHITESPACE_TRANSITIONS[char_class]
    state, split_flags = _FALLBACK_TRANSITIONS.get(state, (state, 0))
    initial_state = _INITIAL_STATE_BY_CLASS.get(char_class, _State.LETTERS)
    run_state = _State.SYMBOLS if char_class == _CharClass.QUOTE else initial_state
    if char_class != _CharClass.END and state in (run_state, _State.SPACE):
        return run_state, split_flags
    return initial_state, split_flags | _SPLIT_HERE


def compose_prefixes(state_maps: np.ndarray) -> np.ndarray:
    """Compose state transition maps (one row per chunk) with an inclusive prefix scan.

    Composition is associative, so doubling the stride takes O(log n) parallel steps.
    """
    state_maps = state_maps.copy()
    stride = 1
    while stride < len(state_maps):
        state_maps[stride:] = np.take_along_axis(
            state_maps[stride:], state_maps[:-stride], axis=1
        )
        stride *= 2
    return state_maps


class PreTokenizer:
    """Splits texts into pre-tokens (words, numbers, symbols, whitespace) that merges never cross."""

    def __init__(self) -> None:
        transitions = [
            _split_step(state, char_class)
            for char_class in _CharClass
            for state in _State
        ]
        self._next, self._cuts = np.array(transitions, np.uint8).T.copy()
        self._sign_of = np.zeros(0x110000, np.uint8)
        self._sign_of_byte = np.zeros(256, np.uint8)
        self._sign_of_byte[:0x80] = self._classify(np.arange(0x80))
        self._sign_of_byte[ord(END_BYTE)] = _CharClass.END

    def piece_starts(self, codes: np.ndarray) -> np.ndarray:
        """Return pre-token start offsets for UTF-8 texts that are each terminated by `END_BYTE`.

        Chunks are processed in two vectorized passes: first from every state, to build their
        transition maps, then from the actual start states given by a prefix scan of those maps.
        """
        char_starts = np.flatnonzero(codes & 0xC0 != 0x80)
        char_classes = np.pad(
            self._signs(codes, char_starts),
            (0, -len(char_starts) % _CHUNK_SIZE),
            "edge",
        )
        row_offsets = (
            (char_classes * np.uint8(len(_State))).reshape(-1, _CHUNK_SIZE).T.copy()
        )

        state_maps = np.arange(len(_State), dtype=np.uint8)[:, None]
        for offsets in row_offsets:
            state_maps = self._next.take(offsets + state_maps)
        states = np.append(
            np.uint8(_State.START), compose_prefixes(state_maps.T)[:-1, _State.START]
        )

        split_flags = np.empty_like(row_offsets)
        for step, offsets in enumerate(row_offsets):
            split_flags[step] = self._cuts.take(offsets + states)
            states = self._next.take(offsets + states)
        split_flags = split_flags.T.ravel()[: len(char_starts)]
        is_split = split_flags & _SPLIT_HERE > 0
        is_split[:-1] |= split_flags[1:] & _SPLIT_BEFORE_PREVIOUS > 0
        return char_starts[is_split]

    def _signs(self, codes: np.ndarray, char_starts: np.ndarray) -> np.ndarray:
        """Return the class of each character."""
        char_classes = self._sign_of_byte.take(codes[char_starts])
        multibyte_idx = np.flatnonzero(char_classes == _CharClass.UNSEEN)
        lead_idx = char_starts[multibyte_idx]
        char_lengths = char_starts[multibyte_idx + 1] - lead_idx
        code_points = codes[lead_idx] & 0x7F >> char_lengths
        for offset in range(1, 4):
            active_idx = np.flatnonzero(char_lengths > offset)
            code_points[active_idx] = (
                code_points[active_idx] << 6
                | codes[lead_idx[active_idx] + offset] & 0x3F
            )
        char_classes[multibyte_idx] = self._classify(code_points)
        return char_classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._sign_of[code_points] == _CharClass.UNSEEN]
        ):
            self._sign_of[code_point] = _classify_character(chr(code_point))
        return self._sign_of[code_points]


def _classify_character(character: str) -> _CharClass:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    if character in _SPECIAL_CHAR_CLASSES:
        return _SPECIAL_CHAR_CLASSES[character]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"a": _CharClass.LETTER, "1": _CharClass.DIGIT, "!": _CharClass.SYMBOL}
    matches = (
        char_class
        for sample, char_class in samples.items()
        if len(pre_tokenize(sample + character)) == 1
    )
    return next(matches, _CharClass.BLANK)


class BpeTokenCounter:
    """Counts BPE tokens per pre-token with a transition table instead of reapplying merges.

    Each state represents the pending bytes whose tokenization can still change. A transition
    consumes one byte and emits the number of tokens that became final. The full transducer is too
    large to store, so transitions are compiled lazily on first use, and the table is reset once it
    exceeds `max_states`.
    """

    _LANES = 1 << 17
    _FEW_LANES = 16

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_states: int = MAX_STATES
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = [left + right for left, right in merges]
        self._openings = {
            token[:size] for token in tokens for size in range(2, len(token) + 1)
        }
        self._max_states = max_states
        self._clear()

    def count(
        self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the token count for each byte span. Spans must be non-empty."""
        counts = np.zeros(len(starts), np.int64)
        for batch_start in range(0, len(starts), self._LANES):
            batch = slice(batch_start, batch_start + self._LANES)
            counts[batch] = self._run_abreast(codes, starts[batch], ends[batch])
        return counts

    def _run_abreast(
        self, codes: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Advance active pre-tokens one byte per vectorized step, then finish the last few serially."""
        counts = np.zeros(len(positions), np.int64)
        lanes = np.arange(len(positions))
        states = np.zeros(len(positions), np.int32)
        while len(lanes) > self._FEW_LANES:
            transitions = self._moves(self._within_bound(states), codes[positions])
            states = self._target[transitions]
            positions = positions + 1
            is_active = positions < ends
            counts[lanes] += (
                self._emitted[transitions] + self._owed[states] * ~is_active
            )
            active_idx = np.flatnonzero(is_active)
            lanes, states, positions, ends = (
                lanes[active_idx],
                states[active_idx],
                positions[active_idx],
                ends[active_idx],
            )
        pending_by_lane = [self._pending[state] for state in states]
        for lane, pending, start, end in zip(
            lanes, pending_by_lane, positions, ends, strict=True
        ):
            counts[lane] += self._run_alone(pending, codes[start:end].tobytes())
        return counts

    def _run_alone(self, pending: bytes, remaining: bytes) -> int:
        state = self._state_of(pending)
        token_count = 0
        for byte in remaining:
            transition = self._row.item(state << 4 | byte >> 4) | byte & 15
            if not self._target.item(transition):
                transition = self._compile(
                    self._within_bound(np.array([state])).item(), byte
                )
            token_count += self._emitted.item(transition)
            state = self._target.item(transition)
        return token_count + self._owed.item(state)

    def _moves(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return the table index of each transition, compiling any that are missing."""
        transitions = self._row[states << 4 | codes >> 4] | codes & 15
        missing_idx = np.flatnonzero(self._target[transitions] == 0)
        missing_keys = states[missing_idx].astype(np.int64) << 8 | codes[missing_idx]
        unique_keys, inverse = np.unique(missing_keys, return_inverse=True)
        compiled = [self._compile(key >> 8, key & 255) for key in unique_keys.tolist()]
        transitions[missing_idx] = np.array(compiled, np.int32)[inverse]
        return transitions

    def _clear(self) -> None:
        # Transitions are sparse, so a state gets a 16-entry row only for each high nibble it uses.
        # Row 0 stays empty, and no transition targets state 0.
        self._row = np.zeros(16, np.int32)
        self._target = np.zeros(16, np.int32)
        self._emitted = np.zeros(16, np.uint16)
        self._moves_used = 16
        self._owed = np.zeros(1, np.uint16)
        self._pending = [b""]
        self._states = {b"": 0}
        self._known_boundaries = {b"": 1}

    def _within_bound(self, states: np.ndarray) -> np.ndarray:
        """Reset the table if it exceeds `max_states`, and return the state IDs, remapped if reset."""
        if len(self._pending) <= self._max_states:
            return states
        pending = [self._pending[state] for state in states]
        self._clear()
        return np.array([self._state_of(text) for text in pending], np.int32)

    def _state_of(self, pending: bytes) -> int:
        state = self._states.setdefault(pending, len(self._pending))
        if state == len(self._pending):
            self._pending.append(pending)
            if state == len(self._owed):
                self._row, self._owed = _double_capacity(self._row), _double_capacity(
                    self._owed
                )
            self._owed[state] = self._boundaries(pending).bit_count() - 1
        return state

    def _compile(self, state: int, byte: int) -> int:
        """Compile one transition and return its table index.

        Regardless of later input, the token containing the new byte starts at one of a few offsets,
        and the prefix before that offset is tokenized independently. A boundary shared by all of
        these candidate tokenizations is final.
        """
        text = self._pending[state] + bytes([byte])
        final_boundaries = self._boundaries(text[:-1])
        for offset in range(len(text) - 1):
            if text[offset:] in self._openings:
                final_boundaries &= self._boundaries(text[:offset])
        next_state = self._state_of(text[final_boundaries.bit_length() - 1 :])

        row_key = state << 4 | byte >> 4
        if not self._row.item(row_key):
            if self._moves_used == len(self._target):
                self._target, self._emitted = _double_capacity(
                    self._target
                ), _double_capacity(self._emitted)
            self._row[row_key] = self._moves_used
            self._moves_used += 16
        transition = self._row.item(row_key) | byte & 15
        self._target[transition] = next_state
        self._emitted[transition] = final_boundaries.bit_count() - 1
        return transition

    def _boundaries(self, text: bytes) -> int:
        """Apply BPE merges to a short string; bit `i` of the result marks a token boundary at `i`."""
        if text not in self._known_boundaries:
            no_merge_rank = len(self._ranks)
            tokens = [text[i : i + 1] for i in range(len(text))]
            while len(tokens) > 1:
                ranks = [
                    self._ranks.get(pair, no_merge_rank) for pair in pairwise(tokens)
                ]
                best_idx = ranks.index(min(ranks))
                if ranks[best_idx] == no_merge_rank:
                    break
                tokens[best_idx : best_idx + 2] = [
                    tokens[best_idx] + tokens[best_idx + 1]
                ]
            ends = accumulate(map(len, tokens), initial=0)
            self._known_boundaries[text] = sum(1 << end for end in ends)
        return self._known_boundaries[text]


def _double_capacity(table: np.ndarray) -> np.ndarray:
    resized = np.zeros(2 * len(table), table.dtype)
    resized[: len(table)] = table
    return resized
