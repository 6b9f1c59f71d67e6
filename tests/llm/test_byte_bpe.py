import base64
import hashlib
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tallyhouse.llm import tokenizing
from tallyhouse.llm.byte_bpe import decode_ids, encode_texts, round_trip
from tallyhouse.llm.jobs import BYTE_RANKS_FILE, encoding_round_trip
from tallyhouse.llm.tokenizing import BatchEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_records,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import by_key

# GPT-2 pre-tokenization regex.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, lang="fr"),
    prose(1, lang="fr"),
    prose(2, 20_000),
    "ab" * 3_000,
]

fragments = st.sampled_from(
    [*" \n\t\r\u00a0\u2003\u0085\x1c.,!'é\u0301Σ中7", "the", "s", "ll", "A"]
)
tricky_texts = st.lists(
    st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=4
)


@pytest.fixture(scope="module")
def by_ranks() -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_tokenizer_path(BYTE_RANKS_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoders(byte_tokenizer, word_tokenizer) -> list[BatchEncoder]:
    return [BatchEncoder(byte_tokenizer), BatchEncoder(word_tokenizer)]


def encoded(encoder: BatchEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


def test_token_ids_match_tiktoken_and_round_trip(
    spark, byte_tokenizer, by_ranks, small_slices
):
    documents = with_conflicting_columns(
        table(spark, TEXTS), "token_ids", "decoded_text"
    )
    actual = sorted_records(
        decode_ids(encode_texts(documents, byte_tokenizer), byte_tokenizer)
    )
    assert sorted_records(round_trip(documents, byte_tokenizer)) == actual
    for row, text in zip(actual, (text or "" for text in TEXTS), strict=True):
        assert row["token_ids"] == by_ranks.encode_ordinary(text)
        assert (row["decoded_text"], row["decoded_bytes"]) == (text, text.encode())
        offsets = list(zip(row["token_starts"], row["token_ends"]))
        assert offsets == byte_tokenizer.encode(text).offsets


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=tricky_texts)
def test_word_splitting_preserves_token_ids(encoders, by_ranks, word_tokenizer, texts):
    assert encoded(encoders[0], texts) == [
        by_ranks.encode_ordinary(text) for text in texts
    ]
    assert encoded(encoders[1], texts) == [
        word_tokenizer.encode(text).ids for text in texts
    ]


def test_full_cache_preserves_token_ids(byte_tokenizer, by_ranks, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 5_000)
    encoder = BatchEncoder(byte_tokenizer)
    for text in map(prose, [1, 2, 3, 1, 2]):
        assert encoded(encoder, [text]) == [by_ranks.encode_ordinary(text)]


def test_skips_word_splitting_for_incompatible_tokenizer(byte_tokenizer):
    tokenizer = Tokenizer.from_str(byte_tokenizer.to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = [prose(1), "", " word"]
    assert encoded(BatchEncoder(tokenizer), texts) == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_decode_preserves_bytes_of_character_split_across_rows(
    spark, byte_tokenizer, by_ranks
):
    ids = by_ranks.encode_ordinary("a😀")
    id_lists = [ids[:-1], ids[-1:], None, [], [None, -1, 10**6]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, token_ids array<int>"
    )
    head, tail, *edge_cases = sorted_records(decode_ids(df.coalesce(1), byte_tokenizer))
    assert head["decoded_text"] == "a\ufffd"
    assert head["decoded_bytes"] + tail["decoded_bytes"] == "a😀".encode()
    assert [row["decoded_text"] for row in edge_cases] == ["", "", "\ufffd" * 3]


def test_report_hashes_token_ids_and_decoded_bytes(spark, by_ranks, tmp_path):
    table(spark, [None, "né"], [None, 1]).write.parquet(f"{tmp_path}/documents.parquet")
    ids = by_ranks.encode_ordinary("né")
    empty_digest, ids_digest, text_digest = (
        hashlib.sha256(data).hexdigest()
        for data in (b"", struct.pack(f"<{len(ids)}I", *ids), "né".encode())
    )
    report = encoding_round_trip(spark, str(tmp_path))
    assert by_key(report, *report.columns) == {
        None: (0, empty_digest, empty_digest, 0),
        1: (len(ids), ids_digest, text_digest, 2),
    }


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert decode_ids(
        encode_texts(table(spark, []), byte_tokenizer), byte_tokenizer
    ).isEmpty()
