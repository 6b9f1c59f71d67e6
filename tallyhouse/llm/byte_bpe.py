"""Byte-level BPE encoding and decoding.

The ``tokenizers`` library merges characters, so each byte is mapped to a printable character
(Radford et al., 2019). Decoding inverts that mapping. A token may contain only part of a
multi-byte character, so token bytes are concatenated before being decoded as UTF-8.
"""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, make_valid_utf8
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    flatten_strings,
)
from tallyhouse.llm.batches import apply_kernel, sanitize_text
from tallyhouse.llm.tokenizing import BatchEncoder

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(0x100 + index) for index, byte in enumerate(_NON_PRINTABLE)
}
_CHAR_TO_BYTE = {ord(character): byte for byte, character in BYTE_TO_CHAR.items()}
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


def tokenizer_from_ranks(path: Path | str) -> Tokenizer:
    """Build a tokenizer with the GPT-2 split pattern from a file of base64 tokens and ranks.

    The file has no merge list: adjacent tokens merge if the result is a token, lowest rank first.
    """
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(BYTE_TO_CHAR): int(rank)
        for token, rank in filter(None, lines)
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def encode_texts(
    documents: DataFrame, tokenizer: Tokenizer, offsets: bool = True
) -> DataFrame:
    """Add ``token_ids`` for each text, with no truncation, special tokens or shuffle.

    ``packed_ids`` stores the ids as little-endian 32-bit integers, the format data loaders read.
    With ``offsets``, ``token_starts`` and ``token_ends`` give each token's code point span, end
    exclusive; a character split across tokens is included in each of their spans. The tokenizer
    must be byte-level and must not modify the text.

    Null or empty text produces no tokens. Rows are encoded independently, so duplicate rows get
    identical results and empty input produces empty output.
    """
    encoder = _Encoder(tokenizer, offsets)
    return apply_kernel(documents, sanitize_text(), encoder, encoder.columns)


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, adding the exact ``decoded_bytes`` and ``decoded_text``.

    Characters split across tokens are reassembled. If the ids start or end mid-character, the text
    contains U+FFFD, but the bytes of consecutive chunks still concatenate losslessly.
    A null or empty list decodes to an empty string, and a null or unknown id decodes to U+FFFD.
    """
    ids = coalesce(col("token_ids").cast("array<int>"), array())
    return _with_decoded_text(
        apply_kernel(df, ids, _Decoder(tokenizer), _Decoder.columns)
    )


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, offsets: bool = True
) -> DataFrame:
    """Run ``encode_texts`` and ``decode_ids`` as one Python step, for checking losslessness."""
    encoder = _Encoder(tokenizer, offsets)
    decoder = _Decoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> dict:
        encoded = encoder(texts)
        return encoded | decoder(encoded["token_ids"])

    schema = f"{encoder.columns}, {decoder.columns}"
    return _with_decoded_text(
        apply_kernel(documents, sanitize_text(), encode_and_decode, schema)
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, offsets: bool):
        self._encoder = BatchEncoder(tokenizer)
        self._offsets = offsets
        self._begun, self._continues = _character_counts(_token_bytes(tokenizer))
        self.columns = "token_ids array<int>, packed_ids binary"
        if offsets:
            self.columns += ", token_starts array<int>, token_ends array<int>"

    def __call__(self, texts: pa.Array) -> dict:
        ids, bounds = self._encoder.encode(texts)
        packed = to_binary_array(ids.astype("<u4"), bounds)
        encoded = {"token_ids": to_list_array(ids, bounds), "packed_ids": packed}
        if self._offsets:
            char_offsets = sizes_to_offsets(self._begun[ids])
            ends = char_offsets[1:] - np.repeat(
                char_offsets[bounds[:-1]], np.diff(bounds)
            )
            starts = ends - self._begun[ids] - self._continues[ids]
            encoded["token_starts"] = to_list_array(starts, bounds)
            encoded["token_ends"] = to_list_array(ends, bounds)
        return encoded


class _Decoder:
    columns = "decoded_bytes binary"

    def __init__(self, tokenizer: Tokenizer):
        self._spellings = _token_bytes(tokenizer)

    def __call__(self, id_lists: pa.Array) -> dict:
        unk_id = len(self._spellings) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(unk_id).to_numpy().view(np.uint32), unk_id
        )
        data, token_bounds = flatten_strings(self._spellings.take(ids))
        bounds = token_bounds[sizes_to_offsets(id_lists.value_lengths().to_numpy())]
        return {"decoded_bytes": to_binary_array(data, bounds)}


def _with_decoded_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "decoded_text", make_valid_utf8(col("decoded_bytes").cast("string"))
    )


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return each token's bytes indexed by id, plus a final U+FFFD entry for unknown ids."""
    bytes_by_id = {
        token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        bytes_by_id[token_id] = token.content.encode()
    values = [
        bytes_by_id.get(token_id, _REPLACEMENT)
        for token_id in range(max(bytes_by_id) + 2)
    ]
    return pa.array(values, pa.large_binary())


def _character_counts(token_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, per token id, how many characters start in it and whether it starts mid-character."""
    data, bounds = flatten_strings(token_bytes)
    is_char_start = data & 0xC0 != 0x80
    return np.diff(sizes_to_offsets(is_char_start)[bounds]), ~is_char_start[bounds[:-1]]
