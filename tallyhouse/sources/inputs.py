"""Track which of an input table's files a stored version has already ingested."""

import hashlib
import json
import re
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import files
from tallyhouse.sources.schemas import schema_of


class Input:
    """A snapshot of an input's ``rows``. Files are listed once, so all job steps see the same set.

    Files are identified by name and must be immutable once delivered. Each manifest of file names
    is stored once in ``manifest_dir``, keyed by its ``digest``, and shared across versions.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, manifest_dir: str):
        self._spark = spark
        self._path = path
        self._lists = manifest_dir
        self.rows = spark.read.schema(schema_of(table)).parquet(path)
        file_paths = (unquote(urlparse(url).path) for url in self.rows.inputFiles())
        self._names = sorted(
            file_path.removeprefix(urlparse(path).path) for file_path in file_paths
        )
        self.digest = hashlib.sha256(json.dumps(self._names).encode()).hexdigest()[:32]

    def absorb(self) -> str:
        """Write the current file manifest if it does not exist, and return its digest."""
        if not files.exists(self._spark, self._list_file(self.digest)):
            files.write_text_atomic(
                self._spark, self._list_file(self.digest), json.dumps(self._names)
            )
        return self.digest

    def arrived_since(self, ingested_digest: str | None) -> DataFrame | None:
        """Return the rows from files not in the given manifest, or None if no files are new."""
        if ingested_digest is None:
            return self.rows
        if ingested_digest == self.digest:
            return None
        ingested_files = set(
            json.loads(files.read_text(self._spark, self._list_file(ingested_digest)))
        )
        new_paths = [
            _escape_glob(self._path + name)
            for name in self._names
            if name not in ingested_files
        ]
        if len(new_paths) in (0, len(self._names)):
            return self.rows if new_paths else None
        reader = self._spark.read.schema(self.rows.schema).option(
            "basePath", self._path
        )
        return reader.parquet(*new_paths)

    def _list_file(self, digest: str) -> str:
        return f"{self._lists}/{digest}.json"


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
