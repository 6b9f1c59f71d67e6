import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard

from tallyhouse.llm.jobs import token_file_index
from tallyhouse.llm.seekable import FrameReader, FrameWriter, checksum_of
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_records,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.world import by_key

TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(0, 20_000),
    *[prose(n, 20) for n in range(60)],
    "twice",
    "twice",
]
IDS = [None, -(2**63), *range(0, 10 * (len(TEXTS) - 4), 10), 2**63 - 1, 2**63 - 1]


@pytest.fixture(scope="module")
def expected(word_tokenizer) -> list[list[int]]:
    return [[*word_tokenizer.encode(text or "").ids, 1] for text in TEXTS]


@pytest.fixture(scope="module")
def folder(spark, word_tokenizer, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tokens") / "a corpus")
    documents_df = with_conflicting_columns(
        table(spark, TEXTS[::-1], IDS[::-1]), "shard", "frame"
    )
    write_token_files(documents_df, path, word_tokenizer, end_id=1)
    # Simulate a partial file left by a lost executor.
    Path(path, "tokens-00000-abandoned.zst").write_bytes(b"unfinished")
    return path


def serialize_documents(*documents: list[int]) -> bytes:
    stream = io.BytesIO()
    writer = FrameWriter(stream, id_bytes=4)
    for doc_id, token_ids in enumerate(documents):
        content = np.array(token_ids, "<u4").tobytes()
        writer.add(
            doc_id, zstandard.compress(content), len(token_ids), checksum_of(content)
        )
    writer.finish()
    return stream.getvalue()


def test_documents_round_trip_in_doc_id_order(spark, folder, expected):
    actual = sorted_records(read_token_files(spark, folder), "start")
    assert [(row["doc_id"], row["token_ids"]) for row in actual] == list(
        zip(IDS, expected)
    )
    assert [row["start"] for row in actual] == [0, *accumulate(map(len, expected[:-1]))]


def test_standard_zstd_decoder_reads_shards_as_one_token_stream(
    spark, folder, expected
):
    manifest = sorted_records(spark.read.parquet(f"{folder}/manifest"), "shard")
    compressed = b"".join(Path(folder, row["file"]).read_bytes() for row in manifest)
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(manifest) > 3
    assert np.frombuffer(content, "<u2").tolist() == [
        n for ids in expected for n in ids
    ]


def test_looks_up_documents_by_id(spark, folder, expected):
    lookup_ids = [*IDS[1::2], IDS[1], 5, None]
    ids_df = table(spark, [""] * len(lookup_ids), lookup_ids).select("doc_id")
    actual = sorted_records(read_token_files(spark, folder, ids_df), "start")
    expected_docs = [
        (n, ids) for n, ids in zip(IDS, expected) if n is not None and n in lookup_ids
    ]
    assert [(row["doc_id"], row["token_ids"]) for row in actual] == expected_docs


def test_corruption_is_detected_and_other_frames_remain_readable():
    # Deliberately corrupt the second document's token IDs.
    data = serialize_documents([1, 2], [70_000], [4]).replace(
        (70_000).to_bytes(4, "little"), bytes(4), 1
    )
    reader = FrameReader(io.BytesIO(data))
    assert [reader.token_ids(frame_index).tolist() for frame_index in (0, 2)] == [
        [1, 2],
        [4],
    ]
    with pytest.raises(OSError, match="checksum"):
        reader.token_ids(1)
    for truncated in (data[:-1], data[:3]):
        with pytest.raises(OSError):
            FrameReader(io.BytesIO(truncated))


def test_write_fails_if_output_directory_exists(spark, folder, word_tokenizer):
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, ["a"]), folder, word_tokenizer, end_id=1)


@pytest.mark.parametrize("texts", [[], ["a cat", None]])
def test_index_reports_offsets_lengths_and_checksums(
    spark, word_tokenizer, tmp_path, texts
):
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_docs = [
        np.array([*word_tokenizer.encode(text or "").ids, 1], "<u4") for text in texts
    ]
    report_df = token_file_index(spark, str(tmp_path))
    assert by_key(report_df, *report_df.columns) == {
        n: (3 * n, len(tokens), zlib.crc32(tokens))
        for n, tokens in enumerate(encoded_docs)
    }
