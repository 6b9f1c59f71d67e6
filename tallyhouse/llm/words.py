"""Dictionary-encode the words and lines of a slice of texts. Words split on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class TextSegments:
    """Segments of all texts in order, dictionary-encoded as ``ids`` into a ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of segments in each text."""
        return np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return each segment's length in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each segment. Unlike ids, hashes are stable across slices."""
        return hash_texts(self.vocabulary)[self.ids]


def hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> TextSegments:
    return _encode_non_blank(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextSegments:
    """Split texts on line feeds, dropping blank lines."""
    return _encode_non_blank(pc.split_pattern(texts, "\n"))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are ASCII whitespace."""
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def _encode_non_blank(lists: pa.Array) -> TextSegments:
    encoded = lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[ids]
    return TextSegments(
        encoded.dictionary,
        ids[is_non_blank],
        sizes_to_offsets(is_non_blank)[lists.offsets.to_numpy()],
    )
