"""Match multiple glob patterns at once with a bit-parallel automaton (Shift-And).

Each pattern has a start bit plus one bit per character to match, and the bits of all patterns are
packed into an array of 64-bit words. A set bit means that the input so far matches the pattern up
to that position. Each input byte advances the bits whose next character matches and preserves
those followed by a wildcard. Running time is linear in the text length for any set of patterns,
and each step is vectorized across all texts in a slice.

``*`` matches any sequence of non-slash characters, ``**`` any sequence, ``?`` a single non-slash
character, and ``[.-]`` one of the listed ASCII characters. A backslash escapes the next character.
A pattern must match the entire text.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import flatten_strings

NO_MATCH = -1

_TOKEN = re.compile(r"\*+|\?|\[[ -\\^-~]+\]|\\?.", re.DOTALL)
_ALL_BYTES = list(range(256))
_NON_SLASH_BYTES = [byte for byte in _ALL_BYTES if byte != ord("/")]
_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_LEADING_BYTES = [byte for byte in _NON_SLASH_BYTES if byte not in _CONTINUATION_BYTES]


def escape(text: str) -> str:
    """Escape glob metacharacters so that the result matches ``text`` literally."""
    return re.sub(r"[*?\[\\]", r"\\\g<0>", text)


class Automaton:
    def __init__(self, patterns: Sequence[str]):
        compiled = [list(_compile_states(pattern)) for pattern in patterns]
        ends = np.cumsum([len(states) for states in compiled], dtype=np.int64)
        n_bits = 64 * (int(ends.max(initial=0)) // 64 + 1)
        entry_masks, loop_masks = np.zeros((2, 256, n_bits), bool)
        for bit, (entry_bytes, loop_bytes) in enumerate(
            state for states in compiled for state in states
        ):
            entry_masks[entry_bytes, bit] = loop_masks[loop_bytes, bit] = True
        self._enters = _pack_bits(entry_masks)
        self._stays = _pack_bits(loop_masks)
        self._starts = _pack_bits(
            np.isin(np.arange(n_bits), ends - [len(states) for states in compiled])
        )
        self._accepts = _pack_bits(np.isin(np.arange(n_bits), ends - 1))
        self._ends = ends

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or ``NO_MATCH``."""
        data, offsets = flatten_strings(texts)
        # Sort by descending length so that texts with bytes remaining are always the leading rows.
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        sizes = np.diff(offsets)[order]
        states = np.tile(self._starts, (len(texts), 1))
        for step, n_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        ):
            current = states[:n_active]
            input_bytes = data[starts[:n_active] + step]
            shifted = current << 1
            shifted[:, 1:] |= current[:, :-1] >> 63
            states[:n_active] = (
                shifted & self._enters[input_bytes] | current & self._stays[input_bytes]
            )

        accepted = states & self._accepts
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_set_bit = 64 * word_index + np.frexp(bits & -bits)[1] - 1
        matches = np.empty(len(texts), np.int64)
        matches[order] = np.where(
            bits != 0, np.searchsorted(self._ends, lowest_set_bit, "right"), NO_MATCH
        )
        return matches


def _compile_states(pattern: str) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the bytes on the incoming transition and on the self-loop of each pattern state."""
    entry_bytes, loop_bytes = [], []
    for token in _TOKEN.findall(pattern):
        if token[0] == "*":
            loop_bytes = _NON_SLASH_BYTES if token == "*" else _ALL_BYTES
            continue
        if token == "?":
            next_states = [(_LEADING_BYTES, _CONTINUATION_BYTES)]
        elif token[0] == "[" and len(token) > 1:
            next_states = [(list(token[1:-1].encode()), [])]
        else:
            next_states = [([byte], []) for byte in token[-1].encode()]
        for state in next_states:
            yield entry_bytes, loop_bytes
            entry_bytes, loop_bytes = state
    yield entry_bytes, loop_bytes


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")
