"""Read and write tokenized documents in the Zstandard seekable format.

File layout, in order:

1. One independent frame per document, containing its token ids as little-endian unsigned integers.
2. A skippable frame with the bytes per token id, the number of documents with a null ``doc_id``
   (stored first), and the 64-bit ids of the remaining documents in ascending order.
3. The standard seek table, with each frame's compressed size, decompressed size and content
   checksum.

Any Zstandard decoder can therefore decompress a file into a flat sequence of token ids, while a
reader that uses the trailing seek table gets random access to individual documents.
"""

from array import array
from struct import calcsize, pack, unpack, unpack_from
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers and checksum flag of the seekable format, and the document id frame's magic number.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ID_FRAME_MAGIC = 0x184D2A50

_SKIPPABLE = "<II"
_ID_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


def checksum_of(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends compressed documents to a stream. Documents must be added in ``doc_id`` order."""

    def __init__(self, stream: BinaryIO, id_bytes: int):
        self._stream, self._id_bytes = stream, id_bytes
        self._entries = bytearray()
        self._doc_ids = array("q")
        self._unnamed = 0

    def add(
        self, doc_id: int | None, frame: bytes, n_tokens: int, checksum: int
    ) -> None:
        self._stream.write(frame)
        self._entries += pack(_ENTRY, len(frame), n_tokens * self._id_bytes, checksum)
        if doc_id is None:
            self._unnamed += 1
        else:
            self._doc_ids.append(doc_id)

    def finish(self) -> None:
        header = pack(_ID_HEADER, self._id_bytes, self._unnamed)
        id_frame = _pack_skippable_frame(
            ID_FRAME_MAGIC, header + np.array(self._doc_ids, "<i8").tobytes()
        )
        entries = bytes(self._entries) + pack(
            _ENTRY, len(id_frame), 0, checksum_of(b"")
        )
        footer = pack(
            _FOOTER, len(entries) // calcsize(_ENTRY), HAS_CHECKSUMS, SEEKABLE_MAGIC
        )
        self._stream.write(
            id_frame + _pack_skippable_frame(SEEK_TABLE_MAGIC, entries + footer)
        )


class FrameReader:
    """Reads individual documents by frame index. Raises ``OSError`` on corrupt data.

    ``starts`` holds each document's token offset within the file.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - calcsize(_FOOTER)
        n_frames, flags, magic = unpack(
            _FOOTER, self._read(footer_offset, calcsize(_FOOTER))
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise OSError("The file does not end in a seek table with checksums")
        seek_table = self._read(
            footer_offset - n_frames * calcsize(_ENTRY), n_frames * calcsize(_ENTRY)
        )
        self._entries = (
            np.frombuffer(seek_table, "<u4").reshape(n_frames, 3).astype(np.int64)
        )
        prefix_sums = np.cumsum(self._entries, axis=0) - self._entries
        self._offsets = prefix_sums[:, 0]
        id_frame = self._frame(n_frames - 1)[calcsize(_SKIPPABLE) :]
        self._id_bytes, self._unnamed = unpack_from(_ID_HEADER, id_frame)
        self._doc_ids = np.frombuffer(id_frame, "<i8", offset=calcsize(_ID_HEADER))
        self.starts = prefix_sums[:-1, 1] // self._id_bytes

    def doc_id(self, index: int) -> int | None:
        return (
            int(self._doc_ids[index - self._unnamed])
            if index >= self._unnamed
            else None
        )

    def places_of(self, doc_id: int) -> range:
        start, end = (
            np.searchsorted(self._doc_ids, doc_id, side) for side in ("left", "right")
        )
        return range(self._unnamed + start, self._unnamed + end)

    def token_ids(self, index: int) -> np.ndarray:
        try:
            content = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise OSError(f"Frame {index} cannot be decompressed") from error
        if checksum_of(content) != self._entries[index, 2]:
            raise OSError(f"Frame {index} fails its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _frame(self, index: int) -> bytes:
        return self._read(int(self._offsets[index]), int(self._entries[index, 0]))

    def _read(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise OSError("The file is cut short")
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return pack(_SKIPPABLE, magic, len(payload)) + payload
