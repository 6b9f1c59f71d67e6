"""Small-file I/O for any file system available through the cluster's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().getName() for status in file_system.globStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


class TempDirectory:
    """A temporary directory with a unique random name, so its creator can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)
