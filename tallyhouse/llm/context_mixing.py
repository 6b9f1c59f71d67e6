"""Task-local implementation of a bitwise context-mixing text model (Mahoney, 2005).

Text is normalized before coding: ASCII letters are lowercased, words are separated by a single
space and a line feed is appended. Each bit of each byte is predicted in four steps:

1. One predictor per order looks up exact counts for the bit's context: the preceding ``order``
   bytes and the earlier bits of the current byte.
2. Two logistic mixers weight the predictors' log odds. One is gated on the evidence levels of the
   longest contexts, the other on the position within the word and the byte.
3. An adaptive probability map refines the mixers' mean, conditioned on the previous byte.
4. A final mixer blends the result with the order-2 predictor, a fallback for atypical text.
   It is reset for each text and trained online.

The first three steps depend only on a short *window* of bytes, packed into an integer whose lowest
byte is the prediction target. They are therefore computed once per distinct window.
"""

from collections.abc import Iterator, Sequence
from copy import copy
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    flatten_strings,
    factorize,
    offsets_to_parent_indices,
    concat_ranges,
    hash_to_slots,
    is_run_start,
)
from tallyhouse.llm.words import is_space

END_BYTE = ord("\n")
MAX_ORDER = 7
# Additive smoothing for both counts of a context, so an unseen context predicts even odds.
PRIOR_COUNT = 0.2
MAX_LOG_ODDS = 12
LEARNING_RATE = 0.08
# The per-text mixer takes an AdaGrad step after each block, damped by a nonzero initial accumulator.
ADAPTATION_RATE, ADAPTATION_DAMPING = 0.15, 200
BLOCK_BYTES = 64
BLOCKS_AT_ONCE = 2**14
WINDOW_BATCH_SIZE = 2**11
REMEMBERED_WINDOW_BITS = 20

# A table cell stores log odds in units of 1/256, with the evidence level in the low three bits.
_ODDS_UNIT, _LEVELS = 256, 8
_MAP_INTERVALS = 16
_INITIAL_BLEND_WEIGHTS = (1.0, 0.0)
# For each of a byte's eight bits: a leading 1, then the byte's bits up to and including that one.
_BIT_TREE_PATHS = (np.arange(256) + 256) >> np.arange(7, -1, -1)[:, None]


def ngram_keys(windows: np.ndarray, order: int) -> np.ndarray:
    """Return each window's n-gram key: its last byte and the preceding ``order`` context bytes.

    Higher bytes are set to 0xFF, which never occurs in UTF-8, so different orders cannot collide.
    """
    return windows | ~np.uint64(256 ** (order + 1) - 1)


class PredictionTable:
    """Lookup table of the log odds of a 1 and evidence level per n-gram bit, packed into 16 bits.

    ``grams`` has a (key, count) row for every byte observed after any of its contexts. The table
    is sized to its input and compares full keys, so hash collisions never merge counts.

    Mixers are trained on bits that the counts already include. ``leave_out=1`` excludes each bit
    from its own prediction; otherwise the mixers would overfit to contexts seen only once.
    """

    def __init__(self, grams: np.ndarray, leave_out: int = 0):
        self._keys, first_indices = np.unique(grams[:, 0], return_index=True)
        self._leave_out, self._extension = leave_out, None
        self._cells = np.empty((len(first_indices), 8), np.int16)
        counts = matching = grams[first_indices, 1]
        for shift in range(8):
            starts = np.flatnonzero(is_run_start(self._keys >> shift + 1))
            totals = np.repeat(
                np.add.reduceat(counts, starts), np.diff(starts, append=len(counts))
            )
            bits = (self._keys >> shift & 1).astype(np.uint8)
            self._cells[:, 7 - shift] = _pack_odds(
                bits, matching - leave_out, totals - matching
            )
            matching = totals
        # Each hash slot points to its most frequent n-gram. The rest fall back to binary search.
        self._bits = max(len(counts) - 1, 1).bit_length()
        self._places = np.zeros(2**self._bits, np.int32)
        count_order = np.argsort(counts)
        self._places[hash_to_slots(self._keys[count_order], self._bits)] = count_order

    def extended(self, grams: np.ndarray) -> "PredictionTable":
        """Return this table extended with n-grams for missing contexts. Duplicates are allowed."""
        if not len(grams):
            return self
        table = copy(self)
        table._extension = PredictionTable(grams, self._leave_out)
        return table

    def lacks_context(self, keys: np.ndarray) -> np.ndarray:
        return (
            self._nearest(keys)[1] > 255
            if len(self._keys)
            else np.ones(len(keys), bool)
        )

    def cells(self, keys: np.ndarray) -> np.ndarray:
        """Return a row of eight cells per n-gram, with 0 for bits whose context is unseen."""
        if len(self._keys):
            indices, xor_distances = self._nearest(keys)
            cells = self._cells.take(indices, axis=0)
            unseen = np.flatnonzero(xor_distances)
            # Two n-grams share contexts up to and including the first bit that differs.
            cells[unseen] *= xor_distances[unseen, None] < np.uint64(
                256 >> np.arange(8)
            )
        else:
            cells = np.zeros((len(keys), 8), np.int16)
        return cells + self._extension.cells(keys) if self._extension else cells

    def _nearest(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each key's longest bit-prefix match, and their XOR distance."""
        indices = self._places.take(hash_to_slots(keys, self._bits))
        xor_distances = self._keys.take(indices) ^ keys
        misses = np.flatnonzero(xor_distances)
        missed_keys = keys[misses]
        upper = np.minimum(
            np.searchsorted(self._keys, missed_keys), len(self._keys) - 1
        )
        lower = np.maximum(upper - 1, 0)
        upper_xor = self._keys[upper] ^ missed_keys
        lower_xor = self._keys[lower] ^ missed_keys
        indices[misses] = np.where(upper_xor < lower_xor, upper, lower)
        xor_distances[misses] = np.minimum(upper_xor, lower_xor)
        return indices, xor_distances


def _pack_odds(bits: np.ndarray, matching: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Build table cells from each context's counts of the matching and the opposite bit value."""
    matching = matching.astype(np.float32)
    other = other.astype(np.float32)
    log_odds = (
        np.log((matching + PRIOR_COUNT) / (other + PRIOR_COUNT))
        * np.float32([-1, 1])[bits]
    )
    quantized = np.rint(np.clip(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS) * _ODDS_UNIT)
    level = np.minimum(np.ceil(np.log1p(matching + other)), _LEVELS - 1)
    return (quantized * _LEVELS + level).astype(np.int16)


class GatedMixer:
    """Logistic regression over log odds, with one weight vector per gate value."""

    def __init__(self, num_gates: int, initial_weights: Sequence[float]):
        self.weights = np.repeat(
            np.float32(initial_weights)[:, None], num_gates, axis=1
        )
        self.evidence = np.zeros(num_gates)
        self._squared_gradients = np.ones(self.weights.shape)

    def mix(self, gates: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        return (self.weights.take(gates, axis=1) * inputs).sum(axis=0)

    def learn(
        self,
        gates: np.ndarray,
        inputs: np.ndarray,
        errors: np.ndarray,
        times: np.ndarray,
    ):
        """Take one AdaGrad step, weighting each bit by its occurrence count in ``times``."""
        size = len(self.evidence)
        gradients = np.stack(
            [np.bincount(gates, row, size) for row in inputs * (errors * times)]
        )
        self._squared_gradients += gradients**2
        self.weights += LEARNING_RATE * gradients / np.sqrt(self._squared_gradients)
        self.evidence += np.bincount(gates, times, size)


class MixerNetwork:
    """The mixers and adaptive probability map that combine table lookups into predictions."""

    def __init__(self, orders: int):
        if not 3 <= orders <= MAX_ORDER:
            raise ValueError(f"The model needs between 3 and {MAX_ORDER} orders")
        self.orders = orders
        initial_weights = 2 * np.arange(1, orders + 1) / (orders * (orders + 1))
        self.mixers = [
            GatedMixer(_LEVELS**3, initial_weights),
            GatedMixer((orders + 1) * 256, initial_weights),
            # The probability map is piecewise linear, so it is a mixer over its input and a bias.
            GatedMixer(256 * _MAP_INTERVALS, (1, 0)),
        ]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the n-gram keys of all windows for order 1, then order 2, and so on."""
        return np.concatenate(
            [ngram_keys(windows, order + 1) for order in range(self.orders)]
        )

    def learn(
        self, table: PredictionTable, windows: np.ndarray, times: np.ndarray
    ) -> None:
        """Train on a batch of windows, weighted by their occurrence counts in ``times``."""
        self.predict(table, windows, np.tile(times, 8))

    def predict(
        self,
        table: PredictionTable,
        windows: np.ndarray,
        times: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the final mixer's inputs per bit. Also train if given per-bit counts ``times``."""
        paths = _get_bit_tree_paths(windows).ravel()
        cells = table.cells(self.keys(windows)).reshape(self.orders, len(windows), 8)
        packed = cells.transpose(0, 2, 1).reshape(self.orders, len(paths))
        levels = (packed[-3:] & _LEVELS - 1).astype(np.int64)
        predictors = (packed >> 3).astype(np.float32) / _ODDS_UNIT

        def run_mixer(
            mixer: GatedMixer, gates: np.ndarray, inputs: np.ndarray
        ) -> np.ndarray:
            log_odds = np.clip(mixer.mix(gates, inputs), -MAX_LOG_ODDS, MAX_LOG_ODDS)
            if times is not None:
                mixer.learn(gates, inputs, (paths & 1) - _squash(log_odds), times)
            return log_odds

        evidence_gates = (levels[0] * _LEVELS + levels[1]) * _LEVELS + levels[2]
        position_gates = np.tile(self._place_in_word(windows) * 256, 8) + (paths >> 1)
        evidence_log_odds = run_mixer(self.mixers[0], evidence_gates, predictors)
        position_log_odds = run_mixer(self.mixers[1], position_gates, predictors)

        mean = (evidence_log_odds + position_log_odds) / 2
        interval = np.clip(mean + _MAP_INTERVALS // 2, 0, _MAP_INTERVALS - 1).astype(
            np.int64
        )
        offset = np.tile((windows >> 8 & 255).view(np.int64) * _MAP_INTERVALS, 8)
        refined = run_mixer(
            self.mixers[2], offset + interval, np.stack([mean, np.ones_like(mean)])
        )
        return np.stack([refined, predictors[1]])

    def _place_in_word(self, windows: np.ndarray) -> np.ndarray:
        position = np.zeros(len(windows), np.int64)
        in_word = np.ones(len(windows), bool)
        for order in range(1, self.orders + 1):
            in_word &= windows >> 8 * order & 255 > ord(" ")
            position += in_word
        return position


class Coder:
    """Computes text code lengths with a trained network, caching predictions for recent windows."""

    def __init__(self, network: MixerNetwork, table: PredictionTable):
        self._network, self._table = network, table
        # All ones is a safe sentinel for empty slots because 0xFF never occurs in UTF-8.
        self._windows = np.full(2**REMEMBERED_WINDOW_BITS, np.iinfo(np.uint64).max)
        # Final mixer inputs, stored as log odds of the observed bits: one row per cached window,
        # one row of zero padding, and scratch space for a batch's uncached windows.
        num_rows = len(self._windows) + 1 + BLOCKS_AT_ONCE * BLOCK_BYTES
        self._inputs = np.zeros((num_rows, 8, len(_INITIAL_BLEND_WEIGHTS)), np.int16)

    def code_lengths(
        self, texts: pa.Array, grams: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits and its normalized length in bytes.

        ``grams`` supplies counts for contexts that occur in the texts but not in the table.
        """
        table = self._table if grams is None else self._table.extended(grams)
        stream = EncodedTexts(texts, self._network.orders)
        padding_row = len(self._windows)
        mixers = _PerTextMixers(len(texts))
        bits = np.zeros(len(texts))
        for text_ids, block_indices, sizes, windows in stream.blocks():
            input_rows = hash_to_slots(windows, REMEMBERED_WINDOW_BITS)
            cache_misses = np.flatnonzero(self._windows.take(input_rows) != windows)
            new_windows, codes = factorize(windows[cache_misses])
            input_rows[cache_misses] = padding_row + 1 + codes
            new_inputs = self._predict_into(
                self._inputs[padding_row + 1 :], table, new_windows
            )

            # Zero-pad each text's last block. Padding has no gradient but costs 8 bits per byte.
            rows = np.full((len(sizes), BLOCK_BYTES), padding_row)
            rows[np.arange(BLOCK_BYTES) < sizes[:, None]] = input_rows
            np.subtract.at(bits, text_ids, 8.0 * (BLOCK_BYTES - sizes))
            # Feed blocks to the mixers in chunks that fit in the CPU cache.
            is_chunk_start = is_run_start(block_indices) | (
                np.arange(len(block_indices)) % 64 == 0
            )
            for start, end in pairwise(
                [*np.flatnonzero(is_chunk_start), len(block_indices)]
            ):
                active = text_ids[start:end]
                bits[active] += mixers.code(
                    active, self._inputs.take(rows[start:end], axis=0)
                )

            slots = hash_to_slots(new_windows, REMEMBERED_WINDOW_BITS)
            self._windows[slots], self._inputs[slots] = new_windows, new_inputs
        return bits, stream.sizes

    def _predict_into(
        self, out: np.ndarray, table: PredictionTable, windows: np.ndarray
    ) -> np.ndarray:
        for start in range(0, len(windows), WINDOW_BATCH_SIZE):
            batch = windows[start : start + WINDOW_BATCH_SIZE]
            scales = np.float32([-_ODDS_UNIT, _ODDS_UNIT]).take(
                _get_bit_tree_paths(batch) & 1
            )
            log_odds = self._network.predict(table, batch).reshape(-1, 8, len(batch))
            out[start : start + len(batch)] = np.rint(log_odds * scales).T
        return out[: len(windows)]


class _PerTextMixers:
    """The final mixers, one per text in a slice."""

    def __init__(self, texts: int):
        self._weights = np.tile(np.float32(_INITIAL_BLEND_WEIGHTS), (texts, 1))
        self._squared_gradients = np.full_like(self._weights, ADAPTATION_DAMPING**2)

    def code(self, texts: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each given text's next block and update its weights."""
        by_bit = blocks.reshape(len(texts), -1, len(_INITIAL_BLEND_WEIGHTS))
        inputs = by_bit.transpose(2, 0, 1).astype(np.float32, order="C")
        probs = _squash(
            np.einsum("itb,ti->tb", inputs, self._weights[texts] / _ODDS_UNIT)
        )
        gradients = np.vecdot(inputs, 1 - probs).T / _ODDS_UNIT
        self._squared_gradients[texts] += gradients**2
        self._weights[texts] += (
            ADAPTATION_RATE * gradients / self._squared_gradients[texts] ** 0.5
        )
        # Multiply first to take fewer logs: float32 fits a product of 4 probabilities, float64 of 32.
        products = (
            probs.reshape(len(texts), 4, 8, -1).prod(axis=1).prod(axis=1, dtype=float)
        )
        return -np.log2(products).sum(axis=1)


class EncodedTexts:
    """The normalized bytes of a slice of texts, read as sliding windows of ``order + 1`` bytes."""

    def __init__(self, texts: pa.Array, order: int):
        data, bounds = flatten_strings(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
        space_mask = is_space(data)
        extra_spaces = np.flatnonzero(space_mask[1:] & space_mask[:-1]) + 1
        data = np.delete(np.where(space_mask, np.uint8(ord(" ")), data), extra_spaces)
        bounds = bounds - np.searchsorted(extra_spaces, bounds)
        # Separate texts with eight line feeds: one terminates a text and all left-pad the next.
        data = np.insert(data, np.repeat(bounds, 8), END_BYTE)
        self.sizes = np.diff(bounds) + 1
        self._starts = bounds[:-1] + 8 * np.arange(len(texts)) + 1
        self._windows = np.ndarray(len(data) - 7, ">u8", data, strides=1)
        self._mask = np.uint64(256 ** (order + 1) - 1)

    def blocks(self, scale: int = 1) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of blocks: every text's first block, then every text's second, and so on.

        Each batch holds its blocks' text indices, indices within the text and sizes, plus one
        window per byte. A batch has at most ``scale * BLOCKS_AT_ONCE`` blocks.
        """
        counts = -(-self.sizes // BLOCK_BYTES)
        all_text_ids = offsets_to_parent_indices(sizes_to_offsets(counts))
        all_block_indices = concat_ranges(np.zeros_like(counts), counts)
        order = np.argsort(all_block_indices, kind="stable")
        for batch in np.array_split(order, -(-len(order) // (scale * BLOCKS_AT_ONCE))):
            text_ids = all_text_ids[batch]
            block_indices = all_block_indices[batch]
            sizes = np.minimum(
                self.sizes[text_ids] - block_indices * BLOCK_BYTES, BLOCK_BYTES
            )
            positions = concat_ranges(
                self._starts[text_ids] + block_indices * BLOCK_BYTES, sizes
            )
            yield text_ids, block_indices, sizes, self._windows[positions].astype(
                np.uint64
            ) & self._mask


def _get_bit_tree_paths(windows: np.ndarray) -> np.ndarray:
    return _BIT_TREE_PATHS.take(windows.astype(np.uint8), axis=1)


def _squash(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic sigmoid, rescaled to the range [1e-6, 1 - 1e-6]."""
    return 0.5 + (0.5 - 1e-6) * np.tanh(0.5 * log_odds)
