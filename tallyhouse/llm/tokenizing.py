"""Tokenize Arrow batches of text with the ``tokenizers`` library, caching each distinct word."""

import os
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_strings,
    flatten_lists,
)
from tallyhouse.llm.batches import apply_kernel, iter_slices, sanitize_text
from tallyhouse.llm.words import hash_texts, is_space

# Size limit of each encoder's cache of segments and their token ids: about 800,000 words.
CACHE_BYTES = 40 * 2**20

_BYTES = np.arange(256)
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_NEVER_SPACE = ~(is_space(_BYTES) | np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3]))
_IS_LETTER = np.isin(_BYTES, list(ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))
_PLAIN_WORD = r"^ \pL+$"
_PROBE_TEXT = "It's  one of the\n\nBest.\nOf 1 234,\t5 (é ß\r\n中 文) a.b, c... the.\n \n 'll x! \n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the local path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


class BatchEncoder:
    """Produces the same ids as tokenizing each full text, without padding or truncation.

    The tokenizer spends nearly all its time on repeated words, so texts are split at word
    boundaries and only cache misses are tokenized. This is valid for tokenizers that split on
    whitespace and punctuation, such as byte-level and word-level ones. If splitting changes the
    encoding of a probe text, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer.from_str(tokenizer.to_str())
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # A vocabulary marks word boundaries with either an end-of-word suffix or a leading space.
        self._suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._marked[token_id] = (
                token.endswith(self._suffix) if self._suffix else token[0] == "Ġ"
            )

        probe = " ".join(
            [_PROBE_TEXT, *map(str, tokenizer.get_added_tokens_decoder().values())]
        )
        self._cache, self._cuts_words = _Cache(), True
        expected_ids = self._tokenizer.encode(probe, add_special_tokens=False).ids
        self._cuts_words = self.encode(pa.array([probe]))[0].tolist() == expected_ids
        self._cache = _Cache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        # Spark allocates one core per task, so disable the library's multithreading by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = flatten_strings(texts)
        split_offsets = self._cuts(data, offsets)
        segments = to_binary_array(data, split_offsets).dictionary_encode()
        ids, segment_offsets = flatten_lists(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return ids, segment_offsets[np.searchsorted(split_offsets, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into segments.

        A space stays attached to the next word; other whitespace and punctuation are split off.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_words:
            spaces = np.flatnonzero(is_space(data[:-1]))
            before_word = spaces[
                _NEVER_SPACE[data[spaces + 1]] & ~is_boundary[spaces + 1]
            ]
            is_boundary[before_word] = True
            is_boundary[before_word[data[before_word] != ord(" ")] + 1] = True
            before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
            is_boundary[
                before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1
            ] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding and caching any cache misses."""
        hashes = hash_texts(segments)
        cache_indices = self._cache.find(segments, hashes)
        misses = np.flatnonzero(cache_indices < 0)
        texts = segments.take(misses).cast(pa.string())
        is_plain_word = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD)) & self._cuts_words
        )
        ids = [
            *map(self._encode_joined, iter_slices([texts.filter(is_plain_word)])),
            *map(self._encode_each, iter_slices([texts.filter(~is_plain_word)])),
        ]
        misses = np.concatenate([misses[is_plain_word], misses[~is_plain_word]])
        cache_indices[misses] = self._cache.add(
            segments.take(misses), hashes[misses], ids
        )
        return self._cache.ids.take(cache_indices)

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode plain words as one string (twice as fast), then split at word-boundary tokens."""
        text = flatten_strings(words)[0].tobytes().decode()
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.int32)
        boundaries = np.flatnonzero(self._marked[ids])
        if len(boundaries) != len(words):
            return self._encode_each(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )
        return to_list_array(ids, offsets)

    def _encode_each(self, segments: pa.Array) -> pa.Array:
        texts = segments.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
        return to_list_array(np.array(encoding.ids, np.int32), sizes_to_offsets(sizes))


class _Cache:
    """Maps text segments to token ``ids`` using flat arrays, at a third of a dict's memory."""

    def __init__(self):
        self._pieces = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def find(self, segments: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each segment's cache index, or -1 on a miss.

        Indices are valid only until the next call, which may evict entries.
        """
        self._make_room()
        if not len(self._pieces):
            return np.full(len(segments), -1)
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int64)
        insertion_points = np.searchsorted(self._sorted_hashes, hashes[order])
        indices[order] = self._places.take(insertion_points, mode="clip")
        return np.where(
            pc.equal(self._pieces.take(indices), segments.cast(pa.binary())),
            indices,
            -1,
        )

    def add(
        self, segments: pa.Array, hashes: np.ndarray, ids: list[pa.Array]
    ) -> np.ndarray:
        indices = len(self._pieces) + np.arange(len(segments))
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._sorted_hashes, hashes[order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insertion_points, hashes[order]
        )
        self._places = np.insert(self._places, insertion_points, indices[order])
        self._pieces = pa.concat_arrays([self._pieces, segments.cast(pa.binary())])
        self.ids = pa.concat_arrays(
            [self.ids, *(chunk.cast(self.ids.type) for chunk in ids)]
        )
        return indices

    def _make_room(self) -> None:
        """Evict the newest quarter of the entries until the cache fits in ``CACHE_BYTES``.

        Frequent words tend to be seen early, so the oldest entries are retained.
        """
        arrays = (self._pieces, self.ids, self._sorted_hashes, self._places)
        if sum(array.nbytes for array in arrays) > CACHE_BYTES:
            n_retained = len(self._pieces) * 3 // 4
            is_retained = self._places < n_retained
            self._pieces, self.ids = self._pieces[:n_retained], self.ids[:n_retained]
            self._sorted_hashes, self._places = (
                self._sorted_hashes[is_retained],
                self._places[is_retained],
            )
            self._make_room()


def broadcast_encoder(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast an encoder. Each Python worker loads it once and reuses its cache across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(BatchEncoder(tokenizer)))


def count_tokens(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of each text (0 for null or empty text)."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer)

    def kernel(texts: pa.Array) -> dict:
        return {"n_tokens": np.diff(encoder.value.encode(texts)[1])}

    return apply_kernel(documents, sanitize_text(), kernel, "n_tokens bigint")


class _PickleByValue:
    """Unpickles to the wrapped value, so a broadcast loads on workers without this package."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)
