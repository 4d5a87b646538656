"""Read files as rows of ``file_path``, ``modified_at``, ``size`` and ``content``."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_COLUMN_MAPPING = {
    "path": "file_path",
    "modificationTime": "modified_at",
    "length": "size",
}


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """List the files at or under ``paths``. A file is opened only if its ``content`` is used."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(paths if isinstance(paths, str) else list(paths))
    return files.withColumnsRenamed(_FILE_COLUMN_MAPPING)


def path_to_glob(file_path: str) -> str:
    """Convert a URL-encoded path from a file listing to a glob that matches only that file."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", unquote(file_path))


def with_file_size(files: DataFrame) -> DataFrame:
    """Add a ``size`` column with the length of ``content`` in bytes."""
    return files.withColumn("size", F.octet_length("content"))
