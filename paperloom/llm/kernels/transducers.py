"""Byte-level BPE as a cascade of two deterministic transducers.

The pre-tokenizer reads characters and emits pre-token boundaries. It has only nine states, so a text is split into
chunks, each chunk's map from entry state to exit state is computed, and a parallel prefix scan composes the maps
(Ladner and Fischer, 1980). All chunks are then processed in parallel from their actual entry states.

The BPE transducer reads the bytes of one pre-token. Each transition is annotated with the net change in token count,
so the total is a sum along a path and the token sequence is never materialized.
"""

from collections.abc import Callable, Iterable, Sequence
from enum import IntEnum

import numpy as np


class CharClass(IntEnum):
    """Character classes for the pre-tokenizer. Letters used in English contractions have their own classes."""

    END, LETTER, STMD, RV, E, L, DIGIT, OTHER, APOSTROPHE, SPACE, BLANK = range(11)


class _State(IntEnum):
    (
        START,
        LETTERS,
        DIGITS,
        OTHERS,
        AFTER_SPACE,
        AFTER_BLANK,
        APOSTROPHE,
        APOSTROPHE_RV,
        APOSTROPHE_L,
    ) = range(9)


SPECIAL_CHAR_CLASSES = {
    **dict.fromkeys("stmd", CharClass.STMD),
    **dict.fromkeys("rv", CharClass.RV),
    **{
        "e": CharClass.E,
        "l": CharClass.L,
        "'": CharClass.APOSTROPHE,
        " ": CharClass.SPACE,
    },
}
# Pre-tokenizer output flags: a boundary before the current character, and a boundary before the previous one.
_HERE, _BEFORE = 1, 2
_START_TRANSITIONS = {
    **dict.fromkeys(
        [CharClass.LETTER, CharClass.STMD, CharClass.RV, CharClass.E, CharClass.L],
        _State.LETTERS,
    ),
    CharClass.END: _State.START,
    CharClass.DIGIT: _State.DIGITS,
    CharClass.OTHER: _State.OTHERS,
    CharClass.APOSTROPHE: _State.APOSTROPHE,
    CharClass.SPACE: _State.AFTER_SPACE,
    CharClass.BLANK: _State.AFTER_BLANK,
}
_CONTRACTIONS = {
    (_State.APOSTROPHE, CharClass.STMD): _State.START,
    (_State.APOSTROPHE, CharClass.RV): _State.APOSTROPHE_RV,
    (_State.APOSTROPHE, CharClass.L): _State.APOSTROPHE_L,
    (_State.APOSTROPHE_RV, CharClass.E): _State.START,
    (_State.APOSTROPHE_L, CharClass.L): _State.START,
}


def _split_step(state: _State, char_class: CharClass) -> tuple[_State, int]:
    r"""Return the next state and boundary flags of the pre-tokenizer, which implements this regex.

    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``
    """
    new_token_state = _START_TRANSITIONS[char_class]
    run_state = _State.OTHERS if char_class == CharClass.APOSTROPHE else new_token_state
    if (state, char_class) in _CONTRACTIONS:
        return _CONTRACTIONS[state, char_class], 0
    if state in (_State.APOSTROPHE_RV, _State.APOSTROPHE_L):
        next_state, boundaries = _split_step(_State.LETTERS, char_class)
        return next_state, boundaries | _BEFORE
    if state == _State.APOSTROPHE:
        return _split_step(_State.OTHERS, char_class)
    if state == _State.START or char_class == CharClass.END:
        return new_token_state, _HERE
    if state in (_State.AFTER_SPACE, _State.AFTER_BLANK):
        if char_class in (CharClass.SPACE, CharClass.BLANK):
            return new_token_state, 0
        return (
            (run_state, _BEFORE)
            if state == _State.AFTER_SPACE
            else (new_token_state, _BEFORE | _HERE)
        )
    return (state, 0) if state == run_state else (new_token_state, _HERE)


# Indexed by ``char_class * len(_State) + state``.
_NEXT_STATE, _OUTPUT = np.array(
    [_split_step(state, char_class) for char_class in CharClass for state in _State],
    np.uint8,
).T.copy()


def entry_states(state_maps: np.ndarray) -> np.ndarray:
    """Return each chunk's entry state, starting from state 0, given one entry-to-exit state map per chunk."""
    prefixes, stride = state_maps.copy(), 1
    while stride < len(prefixes):
        prefixes[stride:] = np.take_along_axis(
            prefixes[stride:], prefixes[:-stride], axis=1
        )
        stride *= 2
    return np.append(np.uint8(0), prefixes[:-1, 0])


def pretoken_starts(char_classes: np.ndarray, chunk_size: int = 128) -> np.ndarray:
    """Return a mask of the characters that start a pre-token. Each text must be terminated by ``CharClass.END``."""
    padded = np.pad(
        char_classes * np.uint8(len(_State)),
        (0, chunk_size - len(char_classes) % chunk_size),
    )
    columns = padded.reshape(-1, chunk_size).T.copy()
    state_maps = np.arange(len(_State), dtype=np.uint8)[:, None]
    for column in columns:
        state_maps = _NEXT_STATE.take(state_maps + column)
    states = entry_states(state_maps.T)
    for column in columns:
        column += states
        states = _NEXT_STATE.take(column)
    outputs = _OUTPUT.take(columns).T.ravel()
    return (
        outputs[: len(char_classes)] & _HERE
        | outputs[1 : len(char_classes) + 1] & _BEFORE
    ) > 0


class BpeTokenCounter:
    """Counts the BPE tokens in pre-tokens. ``merges`` are pairs of byte strings in descending priority order.

    A state is the longest input suffix that is a proper prefix of a token. For each byte of that suffix, it stores the
    last token and the token count delta at that byte; anything earlier is final. There are too many states to
    enumerate, so transitions are compiled lazily and cached, and the cache is cleared whenever it reaches
    ``max_transitions`` entries.
    """

    _START = (b"", (), ())

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], max_transitions: int = 400_000
    ):
        token_ids = {bytes([byte]): byte for byte in range(256)}
        self._merged: dict[int, int] = {}
        self._right_part = [-1] * 256
        for left, right in merges:
            if (
                left + right in token_ids
                or left not in token_ids
                or right not in token_ids
            ):
                raise ValueError("each merge must make a new token of two earlier ones")
            self._merged[token_ids[left] << 32 | token_ids[right]] = token_ids[
                left + right
            ] = len(token_ids)
            self._right_part.append(token_ids[right])
        self._lengths = list(map(len, token_ids))
        self._open_ends = {
            token[:length] for token in token_ids for length in range(len(token))
        }
        self._max_transitions = max_transitions
        self._transitions: dict[int, int] = {}
        self._clear()

    def counts(self, pretokens: Iterable[bytes]) -> list[int]:
        # Each transition is packed as ``next state << 32 | count delta + 2 ** 31`` and keyed by ``state << 32 | byte``.
        get_transition: Callable[[int], int | None] = self._transitions.get
        counts = []
        for pretoken in pretokens:
            state = total = 0
            for byte in pretoken:
                transition = get_transition(state | byte) or self._compile(state, byte)
                biased_delta = transition & 0xFFFFFFFF
                state = transition - biased_delta
                total = total + biased_delta
            counts.append(total - (len(pretoken) << 31))
        return counts

    def _clear(self) -> None:
        self._transitions.clear()
        self._states, self._numbers = [self._START], {self._START: 0}

    def _number(self, state: tuple) -> int:
        if (state_id := self._numbers.setdefault(state, len(self._states))) == len(
            self._states
        ):
            self._states.append(state)
        return state_id << 32

    def _compile(self, source: int, byte: int) -> int:
        suffix, last_tokens, deltas = state = self._states[source >> 32]
        if len(self._transitions) >= self._max_transitions:
            self._clear()
            source = self._number(state)
        token, token_start = self._last_token(last_tokens, byte)
        delta = 1 - sum(deltas[token_start:])
        suffix += bytes([byte])
        n_dropped = next(
            n for n in range(len(suffix) + 1) if suffix[n:] in self._open_ends
        )
        target = self._number(
            (
                suffix[n_dropped:],
                (*last_tokens, token)[n_dropped:],
                (*deltas, delta)[n_dropped:],
            )
        )
        self._transitions[source | byte] = target | delta + (1 << 31)
        return self._transitions[source | byte]

    def _last_token(self, last_tokens: tuple[int, ...], byte: int) -> tuple[int, int]:
        """Return the token that ends at the new byte and its start offset within the state's suffix.

        The token is extended leftwards. The merge candidates are the nodes on the right spine of the preceding token's
        merge tree. It merges with the deepest one for which that merge outranks the merge into the node's parent.
        """
        token, token_start = byte, len(last_tokens)
        while token_start:
            candidate = last_tokens[token_start - 1]
            parent = len(self._right_part)
            best_merge = None
            while candidate >= 0:
                if (
                    merged := self._merged.get(candidate << 32 | token, parent)
                ) < parent:
                    best_merge = merged
                candidate, parent = self._right_part[candidate], candidate
            if best_merge is None:
                break
            token = best_merge
            token_start = len(last_tokens) + 1 - self._lengths[best_merge]
        return token, token_start
