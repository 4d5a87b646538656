"""Folder operations on any file system that Spark is configured for.

Outputs are committed by renaming and are never overwritten, so readers never see partial output.
Like Spark's own streaming checkpoints, this requires a file system with atomic renames (HDFS, ABFS,
a POSIX mount).
"""

import hashlib
import itertools
import logging
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.session import is_single_machine, run_concurrently

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame to a table and returns a DataFrame that reads from it.
Store = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Folder:
    """A path or URI accessible to all executors."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self._location.getParent().toString())

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system, not a remote store."""
        return self._files.getUri().getScheme() == "file"

    def describe_files(self) -> str:
        """Return a fingerprint that changes when the path's files are added, removed or rewritten."""
        summary = self._files.getContentSummary(self._location)
        modified_at = self._files.getFileStatus(self._location).getModificationTime()
        return (
            f"{self.path} {summary.getFileCount()} {summary.getLength()} {modified_at}"
        )

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def date_files_by_name(self) -> None:
        """Set modification times in file name order, since file streams read the oldest first."""
        names = sorted(self.names())
        modified_at = self._files.getFileStatus(self._location).getModificationTime()
        for millis, name in enumerate(names, modified_at - len(names)):
            self._files.setTimes((self / name)._location, millis, -1)

    def names(self) -> list[str]:
        """List the folder's entries, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def numbered(self, key: str) -> dict[int, "Folder"]:
        """Return the subfolders named ``<key>=<integer>``, in ascending numeric order."""
        prefix = f"{key}="
        numbers = sorted(
            int(n.removeprefix(prefix)) for n in self.names() if n.startswith(prefix)
        )
        return {number: self / f"{prefix}{number}" for number in numbers}

    def next_numbered(self, key: str) -> "Folder":
        """Return the next subfolder in the ``<key>=<integer>`` sequence."""
        return self / f"{key}={max(self.numbered(key), default=0) + 1}"

    def edition(self, name: str, fingerprint: str) -> "Folder":
        """Return the versioned subfolder of the output ``name`` for the input ``fingerprint``.

        The first fingerprint maps to ``name`` and each new one to ``name_v2``, ``name_v3`` and so
        on, so output from earlier input is neither overwritten nor mistaken for the current output.
        """
        digest = hashlib.sha256(fingerprint.encode()).hexdigest()
        for version in itertools.count(1):
            versioned_name = name if version == 1 else f"{name}_v{version}"
            marker_folder = self / "_editions" / versioned_name
            if not marker_folder.exists() and not (self / versioned_name).exists():
                (marker_folder / digest).create()
            if (marker_folder / digest).exists():
                return self / versioned_name

    def create(self) -> "Folder":
        self._files.mkdirs(self._location)
        return self

    def remove(self) -> None:
        """Delete recursively. Use only on a folder that the caller wrote earlier in the same run."""
        self._files.delete(self._location, True)

    def rename(self, target: "Folder") -> None:
        # Hadoop would move the folder *into* an existing target.
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def publish(self, write: Callable[[str], None]) -> bool:
        """Call ``write`` on a hidden sibling staging folder, then rename it to this folder.

        Skips the write and returns False if the folder already exists, making retries idempotent.
        The folder name must therefore identify its input, as micro-batch and ``edition`` folder
        names do. Spark ignores hidden staging folders left by failed attempts.
        """
        if self.exists():
            if not self._files.listStatus(self._location):
                raise FileExistsError(
                    f"{self.path} is an empty folder; name one that is not there"
                )
            logger.warning("%s is already published and stays as it is", self.path)
            return False
        staging = self.parent / f"_staging-{uuid.uuid4().hex}"
        write(staging.path)
        staging.rename(self)
        return True

    def publish_table(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Publish ``rows`` as Parquet."""
        return self.publish(rows.write.partitionBy(*partition_by).parquet)

    def publish_tables(self, tables: Mapping[str, DataFrame]) -> bool:
        """Publish several tables atomically, each in a subfolder named after it."""

        def write(path: str) -> None:
            writes = [
                partial(tables[name].write.parquet, f"{path}/{name}") for name in tables
            ]
            run_concurrently(self.spark, writes)

        return self.publish(write)

    def read_table(
        self, schema: StructType, only: Sequence["Folder"] | None = None
    ) -> DataFrame:
        """Read the Parquet table in this folder, restricted to the subfolders in ``only`` if given."""
        paths = [self.path] if only is None else [folder.path for folder in only]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        quoted_cols = (f"`{name.replace('`', '``')}`" for name in schema.fieldNames())
        return reader.parquet(*paths).select(*quoted_cols)

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``rows`` as Parquet, unless already published, and read the table back."""
        self.publish_table(rows, partition_by)
        return self.read_table(rows.schema)


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="kerbflow-")


def _get_shared_root(spark: SparkSession) -> Folder:
    """Return the shared checkpoint folder. Only single-machine sessions fall back to a temp dir."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_single_machine(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Folder(spark, root or _create_local_temp_dir())


def resolve_output_folder(spark: SparkSession, path: str | None, label: str) -> Folder:
    """Return the folder at ``path``, defaulting to a new one under the shared checkpoint folder."""
    if path:
        return Folder(spark, path)
    return _get_shared_root(spark) / f"kerbflow-{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared folder and read it back.

    This truncates the lineage and survives executor loss. It also gives downstream steps column
    pruning and accurate size statistics for planning. The table is deleted on application exit.
    """
    table = resolve_output_folder(rows.sparkSession, None, "step")
    rows.write.parquet(table.path)
    table._files.deleteOnExit(table._location)
    return table.read_table(rows.schema)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = resolve_output_folder(spark, None, "scratch")

    def store(rows: DataFrame) -> DataFrame:
        table = folder / uuid.uuid4().hex
        rows.write.parquet(table.path)
        return table.read_table(rows.schema)

    try:
        yield store
    finally:
        folder.remove()
