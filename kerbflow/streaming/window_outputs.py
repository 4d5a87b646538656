"""Sinks for windowed aggregations: final results of closed windows and revisions for live reads."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbflow.operators.ranking import first_row_per_key
from kerbflow.sources.storage import Folder
from kerbflow.streaming.job import (
    SKIP_EMPTY_BATCHES_CONF,
    ROCKSDB_STATE_CONF,
    BatchHandler,
    StreamJob,
)

# How often to prune obsolete revisions: every ten minutes at the usual trigger interval.
PRUNE_EVERY_BATCHES = 20

# All windows end on a minute boundary.
_CLOSING_STEP_MS = 60_000


class WindowOutput:
    """The sinks of one windowed aggregation, whose rows are keyed by window and ``keys``.

    ``<name>`` receives each window once, when it closes. ``<name>_revisions`` receives a window
    whenever it changes. Start exactly one query, for either sink or for both. ``length`` is used
    only when there is no ``window_end`` column.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        windows: DataFrame,
        keys: Sequence[str] = ("zone_id",),
        large_state: bool = False,
        length: timedelta = timedelta(minutes=5),
    ):
        self._job = job
        self._name = name
        self._windows = windows
        self._keys = ["window_start", *keys]
        window_end = (
            "window_end"
            if "window_end" in windows.columns
            else F.col("window_start") + length
        )
        self._end_ms = F.unix_millis(window_end)
        self._settings = ROCKSDB_STATE_CONF if large_state else {}
        self._closed = job.folder / name
        self._log = job.folder / f"{name}_revisions"
        self._log_schema = StructType(
            [*windows.schema, StructField("revision", LongType())]
        )
        self._needed = self._log.numbered("revision")
        self._written_here: dict[int, Folder] = {}

    def store_closed(self) -> Self:
        """Start appending closed windows."""
        self._job.append(self._windows, self._name, settings=self._settings)
        return self

    def publish_revisions(self) -> Self:
        """Start writing revisions and expose ``latest`` as the temp view ``<job>_<name>``."""
        settings = SKIP_EMPTY_BATCHES_CONF | self._settings
        return self._revise(f"{self._name}_revisions", self._write_revision, settings)

    def store_and_publish(self) -> Self:
        """Start writing both revisions and closed windows from a single stateful query.

        A window's last revision is stored as final once the watermark passes its end. Revisions
        written in this run are deleted some batches after all their windows have closed.
        """
        if (self._closed / "_spark_metadata").exists():
            # Readers of a file sink's folder see only the files listed in its metadata log.
            raise ValueError(
                f"{self._closed.path} belongs to store_closed; use another folder"
            )
        self._closed.create()
        return self._revise(self._name, self._write_and_close, self._settings)

    def closed(self) -> DataFrame:
        return self._closed.read_table(self._windows.schema)

    def revisions(self) -> DataFrame:
        """Read the revision log, in which ``revision`` increases with each batch."""
        return self._log.read_table(self._log_schema)

    def latest(self) -> DataFrame:
        """Return the final values of closed windows and the latest revision of open ones."""
        closed_until_ms = self._closed_by()
        open_windows = self._newest(self._open_revisions(closed_until_ms))
        if closed_until_ms is None:
            return open_windows
        return open_windows.unionByName(
            self.closed().filter(self._end_ms <= closed_until_ms)
        )

    def skip_closed_revisions(self) -> None:
        """Stop reading revisions whose windows have all closed.

        Also delete the revisions that this instance wrote and the previous call excluded.
        """
        for revision_id in self._written_here.keys() - self._needed.keys():
            self._written_here.pop(revision_id).remove()
        revision_ids = (
            self._open_revisions(self._closed_by())
            .select("revision")
            .distinct()
            .collect()
        )
        self._needed = {
            revision_id: self._needed[revision_id] for (revision_id,) in revision_ids
        }

    def _closed_by(self) -> int | None:
        """Return the epoch milliseconds up to which windows have been finalised from revisions."""
        return max(self._closed.numbered("closed_by"), default=None)

    def _open_revisions(self, closed_until_ms: int | None) -> DataFrame:
        revisions = self._log.read_table(
            self._log_schema, only=list(self._needed.values())
        )
        return (
            revisions
            if closed_until_ms is None
            else revisions.filter(self._end_ms > closed_until_ms)
        )

    def _newest(self, revisions: DataFrame) -> DataFrame:
        return first_row_per_key(revisions, self._keys, [F.desc("revision")]).drop(
            "revision"
        )

    def _revise(
        self, output: str, write_batch: BatchHandler, settings: Mapping[str, str]
    ) -> Self:
        def process_batch(updates: DataFrame, batch_id: int) -> None:
            write_batch(updates, batch_id)
            self._refresh_view()

        # The query being replaced may have written more revisions since they were last listed.
        self._job.take_over(output)
        self._needed = self._log.create().numbered("revision")
        self._refresh_view()
        self._job.for_each_batch(
            self._windows, output, process_batch, mode="update", settings=settings
        )
        return self

    def _write_revision(self, updates: DataFrame, batch_id: int) -> None:
        revision_folder = self._log / f"revision={batch_id}"
        if revision_folder.publish_table(updates):
            self._written_here[batch_id] = revision_folder
        else:
            # Already written before a failure, but Spark commits state only if the batch runs.
            updates.write.format("noop").mode("append").save()
        self._needed[batch_id] = revision_folder

    def _write_and_close(self, updates: DataFrame, batch_id: int) -> None:
        self._write_revision(updates, batch_id)
        watermark = self._job.watermark_ms(self._name, batch_id)
        closed_until_ms = self._closed_by()
        cutoff_ms = watermark - watermark % _CLOSING_STEP_MS
        if cutoff_ms > (closed_until_ms or 0):
            newly_closed = self._open_revisions(closed_until_ms).filter(
                self._end_ms <= cutoff_ms
            )
            (self._closed / f"closed_by={cutoff_ms}").publish_table(
                self._newest(newly_closed)
            )
        if (batch_id + 1) % PRUNE_EVERY_BATCHES == 0:
            self.skip_closed_revisions()

    def _refresh_view(self) -> None:
        self.latest().createOrReplaceTempView(self._job.qualified(self._name))
