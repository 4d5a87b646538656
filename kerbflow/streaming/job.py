"""Lifecycle management for the streaming queries that make up a job."""

import itertools
import json
import logging
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.session import is_single_machine, session_settings
from kerbflow.sources.replay import Replay
from kerbflow.sources.storage import Folder

logger = logging.getLogger(__name__)

RAW_TRIGGER_INTERVAL = "5 seconds"
RESULT_TRIGGER_INTERVAL = "30 seconds"
ALLOWED_LATENESS_MIN = 20

STATE_PARTITIONS_SETTING = "spark.kerbflow.statePartitions"

BatchHandler = Callable[[DataFrame, int], None]

# For queries whose state grows with the number of couriers or events, not just zones.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # This metric costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For queries that emit only on input. An empty batch would only evict state, which the next batch
# does anyway.
SKIP_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On a mounted file system, the default checkpoint manager spawns several processes per file rename.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class StreamStatus:
    """Progress metrics for a query's recent micro-batches (Spark retains 100 by default)."""

    name: str
    active: bool
    input_rows: int
    dropped_as_late: int
    watermark: str | None

    @classmethod
    def of(cls, query: StreamingQuery) -> Self:
        """Summarise the recent progress of ``query``.

        ``dropped_as_late`` is counted after partial aggregation, so it may undercount input rows.
        """
        batches = query.recentProgress
        operators = [operator for batch in batches for operator in batch.stateOperators]
        return cls(
            name=query.name,
            active=query.isActive,
            input_rows=sum(batch.numInputRows for batch in batches),
            dropped_as_late=sum(
                operator.numRowsDroppedByWatermark for operator in operators
            ),
            watermark=batches[-1].eventTime.get("watermark") if batches else None,
        )


@dataclass
class StreamJob:
    """A named group of streaming queries that store their outputs and checkpoints in ``folder``.

    A ``live`` job runs until stopped, using each query's trigger interval unless ``interval``
    overrides it. Otherwise the job processes the available data and terminates. Both modes resume
    from their checkpoints. Exiting a ``with`` block stops the job.

    ``state_partitions`` defaults to ``spark.kerbflow.statePartitions``, falling back to the
    session's shuffle partitions, and is fixed when a query first starts. ``lateness_min`` is how
    far a row may lag the latest event of its kind for sessions, tracking and placed revenue;
    later rows are routed to a separate late-data output.
    """

    name: str
    folder: Folder
    live: bool = False
    interval: str | None = None
    state_partitions: int | None = None
    lateness_min: int = ALLOWED_LATENESS_MIN

    def __post_init__(self) -> None:
        self._started: dict[str, StreamingQuery] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def lateness(self) -> str:
        return f"{self.lateness_min} minutes"

    def progress(self, output: str) -> Folder:
        return self.folder / "progress" / output

    def watermark_ms(self, output: str, batch_id: int) -> int:
        """Read the watermark a batch uses to close windows from Spark's write-ahead offset log."""
        offset_file = self.progress(output) / "offsets" / str(batch_id)
        version, metadata, *_ = offset_file.read_text().splitlines()
        if version != "v1":
            raise ValueError(
                f"the progress of {output} has the unknown format {version}"
            )
        return json.loads(metadata)["batchWatermarkMs"]

    def qualified(self, output: str) -> str:
        """Return the job-qualified name used for an output's query and view."""
        return f"{self.name}_{output}"

    def append(
        self,
        df: DataFrame,
        output: str,
        trigger_interval: str = RESULT_TRIGGER_INTERVAL,
        partition_by: Sequence[str] = (),
        settings: Mapping[str, str] | None = None,
    ) -> Callable[[], DataFrame]:
        """Append ``df`` exactly once to a Parquet folder and return a function that reads it."""
        target = self.folder / output
        writer = df.writeStream.format("parquet").option("path", target.path)
        self._start(
            writer.partitionBy(*partition_by), output, trigger_interval, settings
        )
        return lambda: target.read_table(df.schema)

    def for_each_batch(
        self,
        df: DataFrame,
        output: str,
        handler: BatchHandler,
        trigger_interval: str = RESULT_TRIGGER_INTERVAL,
        mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Pass every micro-batch to ``handler``. A batch is redelivered after a failure."""
        writer = df.writeStream.outputMode(mode).foreachBatch(handler)
        self._start(writer, output, trigger_interval, settings)

    def running(self) -> list[str]:
        """Return the names of this job's active queries."""
        return [name for name, query in self._started.items() if query.isActive]

    @contextmanager
    def noting_starts(self) -> Iterator[set[str]]:
        """Yield a set that is populated on exit with the names of queries started in the block."""
        snapshot, names = dict(self._started), set()
        try:
            yield names
        finally:
            names.update(
                name
                for name, query in self._started.items()
                if query != snapshot.get(name)
            )

    def status(self) -> list[StreamStatus]:
        return [StreamStatus.of(query) for query in self._started.values()]

    def catch_up(self) -> None:
        """Block until all available input is processed. If any query fails, stop them all."""
        try:
            for query in self._started.values():
                if self.live:
                    query.processAllAvailable()
                else:
                    query.awaitTermination()
        except BaseException:
            self.stop()
            raise

    def play(self, *replays: Replay, batches: int | None = None) -> None:
        """Replay the next ``batches`` (all by default) into a live job, one batch at a time."""
        pending = max(replay.pending for replay in replays)
        for _ in range(pending if batches is None else min(batches, pending)):
            for replay in replays:
                replay.release()
            self.catch_up()
        self.catch_up()

    def finish_stage(self) -> None:
        """Wait for upstream queries to finish, unless the job is live.

        Call this before starting queries that read this job's own outputs. With ``availableNow``
        they list their input only once, so it must already exist.
        """
        if not self.live:
            self.catch_up()

    def supervise(self, poll_interval_s: int = 5, log_interval_s: int = 600) -> None:
        """Block while the job runs. If any query fails, stop the rest and raise its error."""
        with self:
            for poll_count in itertools.count(1):
                active_names = self.running()
                for query in self._started.values():
                    if error := query.exception():
                        raise error
                if (
                    not active_names
                    or poll_count * poll_interval_s % log_interval_s < poll_interval_s
                ):
                    for status in self.status():
                        logger.info("%s", status)
                if not active_names:
                    return
                self._started[active_names[0]].awaitTermination(poll_interval_s)

    def stop(self, names: Collection[str] | None = None) -> None:
        """Stop the named queries (all by default). Interrupted batches are rerun on restart."""
        for name in self.running():
            if names is None or name in names:
                logger.info("stopping %s", name)
                self._started[name].stop()

    def take_over(self, output: str) -> None:
        """Stop the session's active query for ``output``, even if another instance started it."""
        for query in self.spark.streams.active:
            if query.name == self.qualified(output):
                logger.info("replacing %s", query.name)
                query.stop()

    def _default_partitions(self) -> int | str | None:
        for conf_key in (STATE_PARTITIONS_SETTING, "spark.sql.shuffle.partitions"):
            if num_partitions := self.spark.conf.get(conf_key, None):
                return num_partitions
        # Streaming queries cannot coalesce Spark's default 200 shuffle partitions, which adds
        # overhead to every batch on a single machine.
        return (
            self.spark.sparkContext.defaultParallelism
            if is_single_machine(self.spark)
            else None
        )

    def _start(
        self,
        writer: DataStreamWriter,
        output: str,
        trigger_interval: str,
        extra_settings: Mapping[str, str] | None,
    ) -> None:
        self.take_over(output)
        name = self.qualified(output)
        settings = dict(extra_settings or {})
        if num_partitions := self.state_partitions or self._default_partitions():
            settings["spark.sql.shuffle.partitions"] = str(num_partitions)
        if self.folder.is_mounted():
            settings.update(_MOUNTED_CHECKPOINT_CONF)
        trigger_options = (
            {"processingTime": self.interval or trigger_interval}
            if self.live
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.progress(output).path)
        # A query copies the session's settings when it starts.
        with session_settings(self.spark, settings):
            self._started[name] = (
                writer.queryName(name).trigger(**trigger_options).start()
            )
