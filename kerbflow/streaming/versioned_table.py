"""A versioned, copy-on-write Parquet table that a stream updates one micro-batch at a time."""

from collections import deque
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from kerbflow.sources.storage import Folder

# Retain superseded files for this many more versions, as readers may still be using them.
RETAINED_VERSIONS = 120


def _bloom_filter_options(key: str) -> dict[str, str]:
    """Return Parquet options for a Bloom filter on ``key``, sized to each row group's key count."""
    return {
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{key}": "12",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(8 << 20),
    }


class VersionedTable:
    """A table partitioned by the integer column ``part`` and stored as ``version=<n>/part=<p>``.

    Each version contains only the partitions it changes and is committed with a single rename. The
    current snapshot is the latest version of each partition. If ``key`` is set, files include a
    Bloom filter on that column so that lookups can skip non-matching row groups.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        grace_versions: int = RETAINED_VERSIONS,
        key: str | None = None,
    ):
        self._options = _bloom_filter_options(key) if key else {}
        self._folder = folder.create()
        self._schema = StructType([*schema, StructField("part", LongType())])
        self._grace_versions = grace_versions
        self._parts: dict[int, Folder] = {}
        self._written_here: set[Folder] = set()
        self._superseded: deque[list[Folder]] = deque()
        self.version = -1
        self.refresh()

    @property
    def parts(self) -> set[int]:
        return set(self._parts)

    def refresh(self) -> None:
        """Load the versions committed since the last refresh."""
        for version, folder in self._folder.numbered("version").items():
            if version > self.version:
                self._parts = self._parts | folder.numbered("part")
                self.version = version

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, including ``part``, optionally limited to ``partitions``."""
        folders = [
            folder
            for part, folder in self._parts.items()
            if partitions is None or part in partitions
        ]
        return self._folder.read_table(self._schema, only=folders)

    def commit(self, df: DataFrame, version: int) -> None:
        """Commit a version that replaces every partition present in ``df``."""
        target = self._folder / f"version={version}"
        previous = self._parts
        if target.publish(
            df.write.options(**self._options).partitionBy("part").parquet
        ):
            written = target.numbered("part")
            self._written_here.update(written.values())
            self._superseded.append(
                [previous[part] for part in written if part in previous]
            )
        self.refresh()
        while len(self._superseded) > self._grace_versions:
            self._remove_own(self._superseded.popleft())

    def _remove_own(self, partitions: list[Folder]) -> None:
        """Delete superseded partitions written by this instance, keeping those of earlier runs."""
        for partition in self._written_here.intersection(partitions):
            self._written_here.remove(partition)
            partition.remove()
            if not partition.parent.numbered("part"):
                partition.parent.remove()
