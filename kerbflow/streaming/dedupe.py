"""Streaming deduplication that writes each event exactly once, keeping its first arrival.

``dropDuplicatesWithinWatermark`` would keep an arbitrary duplicate, drop late events that are not
duplicates, and shuffle all duplicates of an event to one task. Instead, each micro-batch is
deduplicated and anti-joined against the existing output, like an insert-only merge. The output
folder serves as the deduplication state, so it survives restarts. The three classes differ in how
much of it they scan.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbflow.feeds import RETENTION_HOURS
from kerbflow.functions.clock import HOUR_S, MICROS_PER_SECOND, MINUTE_S
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.session import run_concurrently
from kerbflow.sources.storage import Folder, scratch_tables
from kerbflow.streaming.job import StreamJob

DEDUPE_RETENTION_S = 20 * MINUTE_S

_TIME_BUCKET_S = 5 * MINUTE_S

Selection = Callable[[DataFrame], DataFrame]


class FirstArrivalDeduplicator:
    """Deduplicates a stream, applies ``transform`` and appends to the Parquet folder ``output``.

    Keys are tracked for at least ``DEDUPE_RETENTION_S`` of ingestion time: each batch is written to
    the five-minute partition of its latest arrival, and only recent partitions are scanned. If
    ``keep_hours`` is set, batches written by this instance are deleted once they fall that far
    behind the stream.

    ``transform`` must preserve the ``keys`` columns. Spark cannot push column pruning into a
    micro-batch, so ``stream_df`` should contain only the required columns.
    """

    def __init__(
        self,
        job: StreamJob,
        output: str,
        stream_df: DataFrame,
        transform: Selection = lambda df: df,
        keys: Sequence[str] = ("event_id",),
        keep_hours: int | None = None,
    ):
        job.take_over(output)
        self._job = job
        self._output = output
        self._source = stream_df
        self._select = transform
        self._keys = list(keys)
        self._keep_hours = keep_hours
        self._schema = transform(stream_df).schema
        self._folder = (job.folder / output).create()
        self._slots = self._folder.numbered("slot")
        self._expiring: dict[Folder, int] = {}

    def start(self) -> Self:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.land(batch_df, batch_id)

        self._job.for_each_batch(self._source, self._output, process_batch)
        return self

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return self._folder.read_table(self._schema)

    def stream(self) -> DataFrame:
        """Read the deduplicated output as a stream for downstream queries."""
        reader = self._folder.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._folder.path)

    def land(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate and write one micro-batch. Reprocessing a batch is idempotent."""
        ingestion_s = F.unix_seconds("ingestion_time")
        earliest_s, latest_s = batch_df.agg(
            F.min(ingestion_s), F.max(ingestion_s)
        ).first()
        if latest_s is not None:
            self._append(batch_df, batch_id, earliest_s - DEDUPE_RETENTION_S, latest_s)

    def _filed_since(self, since_s: int) -> DataFrame:
        partitions = [
            folder
            for bucket, folder in self._slots.items()
            if bucket >= since_s // _TIME_BUCKET_S
        ]
        return self._with_batch(partitions)

    def _with_batch(self, folders: Sequence[Folder]) -> DataFrame:
        schema = StructType([*self._schema, StructField("batch", LongType())])
        return self._folder.read_table(schema, only=folders)

    def _append(
        self, df: DataFrame, batch_id: int, since_s: int, partition_time_s: int
    ) -> Folder:
        existing_keys_df = self._filed_since(since_s).select(*self._keys)
        new_df = self._select(deduplicate_events(df, self._keys)).join(
            existing_keys_df, self._keys, "left_anti"
        )
        partition = self._folder / f"slot={partition_time_s // _TIME_BUCKET_S}"
        self._publish(new_df, partition / f"batch={batch_id}", partition_time_s)
        self._slots[partition_time_s // _TIME_BUCKET_S] = partition
        for folder in [
            folder for folder, expiry_s in self._expiring.items() if expiry_s < since_s
        ]:
            del self._expiring[folder]
            folder.remove()
        return partition / f"batch={batch_id}"

    def _publish(self, df: DataFrame, target: Folder, partition_time_s: int) -> None:
        if target.publish_table(df) and self._keep_hours is not None:
            self._expiring[target] = partition_time_s + self._keep_hours * HOUR_S


class SparseEventDeduplicator(FirstArrivalDeduplicator):
    """Deduplicator for a highly selective ``transform``, such as alerts. Keys never expire.

    Only rows whose keys pass ``transform`` in the current batch are shuffled.
    """

    def land(self, batch_df: DataFrame, batch_id: int) -> None:
        keys = self._keys
        with scratch_tables(self._job.spark) as materialise:
            candidate_keys_df = materialise(self._select(batch_df).select(*keys))
            existing_keys_df = (
                self.read().select(*keys).join(candidate_keys_df, keys, "left_semi")
            )
            deduped_df = deduplicate_events(
                batch_df.join(candidate_keys_df, keys, "left_semi"), keys
            )
            new_df = self._select(deduped_df).join(existing_keys_df, keys, "left_anti")
            (self._folder / f"batch={batch_id}").publish_table(new_df)


class EventTimeDeduplicator(FirstArrivalDeduplicator):
    """Maintains a staging extract that is free of duplicates, however late they arrive.

    Duplicates share an ``event_time``, so partitions from that time onwards are scanned. To bound
    the scan, any row at least the job's ``lateness_min`` behind the latest event of earlier batches
    is routed to ``<output>_late``, duplicate or not. A downstream query with the same watermark
    delay therefore drops nothing. ``transform`` must preserve ``event_time``.
    """

    def __init__(
        self, job: StreamJob, output: str, stream_df: DataFrame, transform: Selection
    ):
        super().__init__(job, output, stream_df, transform, keep_hours=RETENTION_HOURS)
        self._newest_micros: int | None = None
        self._unmeasured = list(self._slots.values())

    def timing(self, batch_id: int, predicate: Column) -> Column:
        """Build the aggregate of time stats that ``land`` needs for rows matching ``predicate``."""
        is_late = self._is_late(batch_id)
        event_s = F.unix_seconds("event_time")
        ingestion_s = F.unix_seconds("ingestion_time")
        agg_exprs = alias_columns(
            late_rows=F.count_if(predicate & is_late),
            since_s=F.min(
                F.when(
                    predicate & ~is_late,
                    F.least(event_s, ingestion_s - DEDUPE_RETENTION_S),
                )
            ),
            filed_at_s=F.max(F.when(predicate, F.greatest(event_s, ingestion_s))),
        )
        return F.struct(*agg_exprs)

    def land(
        self, batch_df: DataFrame, batch_id: int, stats: Row | None = None
    ) -> DataFrame:
        """Deduplicate and write one micro-batch, and return the inserted rows.

        Passing ``stats`` precomputed with ``timing`` saves a scan of the batch.
        """
        is_late = self._is_late(batch_id)
        if stats is None:
            (stats,) = batch_df.agg(self.timing(batch_id, F.lit(True))).first()
        late_count, since_s, partition_time_s = stats
        if late_count:
            late_folder = (
                self._job.folder / f"{self._output}_late" / f"batch={batch_id}"
            )
            self._publish(
                self._select(batch_df.filter(is_late)), late_folder, partition_time_s
            )
        if since_s is not None:
            self._unmeasured = [
                self._append(
                    batch_df.filter(~is_late), batch_id, since_s, partition_time_s
                )
            ]
        return self._folder.read_table(self._schema, only=self._unmeasured)

    def earlier(self, batch_id: int, since_s: int) -> DataFrame:
        """Read rows from batches before ``batch_id`` with an event time at or after ``since_s``."""
        is_recent = F.col("event_time") >= F.timestamp_seconds(F.lit(since_s))
        history_df = self._filed_since(since_s).filter(
            is_recent & (F.col("batch") < batch_id)
        )
        return history_df.drop("batch")

    def _is_late(self, batch_id: int) -> Column:
        if self._unmeasured:
            history_df = self._with_batch(self._unmeasured).filter(
                F.col("batch") < batch_id
            )
            max_micros = F.greatest(
                F.max(F.unix_micros("event_time")), F.lit(self._newest_micros)
            )
            (self._newest_micros,), self._unmeasured = (
                history_df.agg(max_micros).first(),
                [],
            )
        if self._newest_micros is None:
            return F.lit(False)
        lateness_micros = self._job.lateness_min * MINUTE_S * MICROS_PER_SECOND
        return F.unix_micros("event_time") <= self._newest_micros - lateness_micros


def write_batch_to_extracts(
    batch_df: DataFrame, batch_id: int, routes: Mapping[EventTimeDeduplicator, Column]
) -> list[DataFrame]:
    """Write to each extract the rows of a mixed batch that match its predicate.

    Every action on a micro-batch scans all of it regardless of filters, so the ``timing`` stats for
    all extracts are computed in a single pass.
    """
    all_stats = batch_df.agg(
        *(extract.timing(batch_id, predicate) for extract, predicate in routes.items())
    ).first()
    write_tasks = [
        partial(extract.land, batch_df.filter(predicate), batch_id, stats)
        for (extract, predicate), stats in zip(routes.items(), all_stats)
    ]
    return run_concurrently(batch_df.sparkSession, write_tasks)
