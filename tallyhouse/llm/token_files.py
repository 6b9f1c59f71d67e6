"""Write a corpus as compressed token files, and read back all or selected documents.

Documents are tokenized and compressed map-side, so only compressed frames are shuffled. Frames are
range-partitioned by ``doc_id``, and each range becomes one file in the ``seekable`` format. Each
task attempt writes to a unique file name, and the directory's ``manifest`` table lists only files
from attempts that Spark accepted. A lost executor therefore leaves at most an orphaned file, and
a directory without a manifest is an incomplete write.

Tasks access the directory through PyArrow: a shared mount, HDFS, S3 or Google Cloud Storage.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from tallyhouse import files
from tallyhouse.llm.arrays import to_binary_array, to_list_array, sizes_to_offsets
from tallyhouse.llm.batches import SLICE_BYTES, apply_kernel, sanitize_text
from tallyhouse.llm.id_sets import sample_range_boundaries, with_range_id
from tallyhouse.llm.seekable import FrameReader, FrameWriter, checksum_of
from tallyhouse.llm.tokenizing import broadcast_encoder
from tallyhouse.scratch import materialize

_FRAME_DDL = "frame binary, n_tokens bigint, checksum bigint"
_MANIFEST_DDL = (
    "shard bigint, file string, from_id bigint, n_documents bigint, n_tokens bigint"
)
_DOCUMENT_DDL = "doc_id bigint, start bigint, token_ids array<int>, packed_ids binary"

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    documents_per_file: int = 100_000,
    level: int = 3,
) -> DataFrame:
    """Write the untruncated token ids of each ``text`` followed by ``end_id``, by ``doc_id`` order.

    Returns the manifest, ordered by ``shard``, with each shard's ``file``, inclusive ``doc_id``
    lower bound (``from_id``), ``n_documents``, ``n_tokens`` and global token offset (``start``).
    ``folder`` must not already exist.

    Null or empty text is written as just ``end_id``. Rows with a null ``doc_id`` sort first. Rows
    with duplicate ids are all written, in a deterministic order based on their content. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    texts_df = documents.select(col("doc_id").cast("bigint"), "text")
    boundaries = sample_range_boundaries(texts_df, documents_per_file)
    compress = partial(
        _compress, broadcast_encoder(spark, tokenizer), end_id, id_bytes, level
    )
    frames_df = apply_kernel(texts_df, sanitize_text(), compress, _FRAME_DDL)
    manifest_df = (
        with_range_id(frames_df.drop("text"), boundaries, "shard")
        .repartition(len(boundaries) + 1, "shard")
        .sortWithinPartitions("shard", "doc_id", "frame")
        .mapInArrow(
            partial(_write_shards, folder, [-(2**63), *boundaries], id_bytes),
            _MANIFEST_DDL,
        )
    )
    # This unpartitioned window has one row per file, and ``sample_range_boundaries`` caps the
    # number of files.
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    token_offset = coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    materialize(manifest_df).withColumn("start", token_offset).write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, ids: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``token_ids`` for all documents, or only those in ``ids``.

    ``ids`` is a single-column DataFrame of document ids. ``start`` is the document's global token
    offset, and ``packed_ids`` holds its token ids as little-endian 32-bit integers. Only requested
    frames are read, and each is verified against its checksum. Requested ids are deduplicated,
    and null or unknown ids are ignored.
    """
    folder = files.qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    boundaries = sorted(manifest_df.select("from_id").toArrow()["from_id"].to_pylist())
    if ids is None:
        requests_df = manifest_df.select("file", "start").repartition(
            max(len(boundaries), 1)
        )
    else:
        distinct_ids_df = (
            ids.toDF("doc_id").select(col("doc_id").cast("bigint")).dropna().distinct()
        )
        shards_df = with_range_id(
            manifest_df.withColumnRenamed("from_id", "doc_id"), boundaries, "range"
        )
        requests_df = (
            with_range_id(distinct_ids_df, boundaries, "range")
            .join(shards_df.select("range", "file", "start"), "range")
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
    return requests_df.mapInArrow(partial(_read_requests, folder), _DOCUMENT_DDL)


def _compress(
    encoder: Broadcast, end_id: int, id_bytes: int, level: int, texts: pa.Array
) -> dict:
    ids, offsets = encoder.value.encode(texts)
    ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    payloads = [ids[start:end].tobytes() for start, end in pairwise(offsets)]
    return {
        "frame": list(map(zstandard.ZstdCompressor(level).compress, payloads)),
        "n_tokens": np.diff(offsets),
        "checksum": list(map(checksum_of, payloads)),
    }


def _write_shards(
    folder: str, from_ids: list[int], id_bytes: int, batches: Batches
) -> Batches:
    for shard, rows in groupby(_iter_rows(batches), key=itemgetter("shard")):
        file_system, path = _resolve_path(folder)
        file_system.create_dir(path)
        file_name = f"tokens-{shard:05d}-{uuid4().hex[:12]}.zst"
        n_documents = n_tokens = 0
        with file_system.open_output_stream(
            f"{path}/{file_name}", None, SLICE_BYTES
        ) as stream:
            writer = FrameWriter(stream, id_bytes)
            for row in rows:
                writer.add(
                    row["doc_id"], row["frame"], row["n_tokens"], row["checksum"]
                )
                n_documents, n_tokens = n_documents + 1, n_tokens + row["n_tokens"]
            writer.finish()
        manifest_entry = {"shard": shard, "file": file_name, "from_id": from_ids[shard]}
        counts = {"n_documents": n_documents, "n_tokens": n_tokens}
        yield pa.RecordBatch.from_pylist([manifest_entry | counts])


def _read_requests(folder: str, batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for document in _read_requested_documents(folder, _iter_rows(batches)):
        buffer.append(document)
        buffered_bytes += document[2].nbytes
        if buffered_bytes > SLICE_BYTES:
            yield _build_document_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_document_batch(buffer)


def _read_requested_documents(folder: str, requests: Iterable[dict]) -> Iterator[tuple]:
    """Yield ``(doc_id, start, token_ids)``. A request without a ``doc_id`` reads the whole file."""
    for file_name, file_requests in groupby(requests, key=itemgetter("file")):
        file_system, path = _resolve_path(folder)
        with file_system.open_input_file(f"{path}/{file_name}") as stream:
            reader = FrameReader(stream)
            for request in file_requests:
                is_full_scan = "doc_id" not in request
                indices = (
                    range(len(reader.starts))
                    if is_full_scan
                    else reader.places_of(request["doc_id"])
                )
                for index in indices:
                    start = request["start"] + int(reader.starts[index])
                    yield reader.doc_id(index), start, reader.token_ids(index)


def _build_document_batch(documents: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, tokens = zip(*documents)
    ids = np.concatenate(tokens).astype("<i4")
    offsets = sizes_to_offsets(np.array(list(map(len, tokens))))
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "token_ids": to_list_array(ids, offsets).cast(pa.list_(pa.int32())),
            "packed_ids": to_binary_array(ids, offsets).cast(pa.binary()),
        }
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _resolve_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Convert a fully qualified Hadoop path to a PyArrow file system and path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
