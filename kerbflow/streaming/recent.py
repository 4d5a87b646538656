"""A live view of a feed's latest rows, for monitoring ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import COURIERS, ORDERS, Feed
from kerbflow.operators.ranking import top_rows
from kerbflow.streaming.job import RAW_TRIGGER_INTERVAL, StreamJob
from kerbflow.streaming.versioned_table import VersionedTable

DISPLAY_COLUMNS = {
    ORDERS: ("event_id", "order_id", "zone_id", "event_type", "event_time"),
    COURIERS: (
        "event_id",
        "courier_id",
        "zone_id",
        "courier_status",
        "speed_kmh",
        "event_time",
    ),
}


class RecentRows:
    """Starts a query that maintains the latest ``count`` rows in the view ``<job>_recent_<feed>``.

    Only those rows are persisted between batches, so the view's cost stays constant over time and
    its contents survive restarts.
    """

    def __init__(
        self, job: StreamJob, feed: Feed, stream_df: DataFrame, count: int = 20
    ):
        output = f"recent_{feed.name}"
        display_df = stream_df.select(*DISPLAY_COLUMNS[feed], "ingestion_time")
        self._count = count
        self._view = job.qualified(output)
        self._table = VersionedTable(job.folder / output, display_df.schema)
        self.read().createOrReplaceTempView(self._view)
        job.for_each_batch(display_df, output, self._update, RAW_TRIGGER_INTERVAL)

    def read(self) -> DataFrame:
        """Return the retained rows, ranked newest first in the ``position`` column."""
        return self._newest(self._table.read()).drop("ingestion_time", "part")

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_rows(
            df, [F.desc("event_time"), "event_id", "ingestion_time"], self._count
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.refresh()
        if batch_id > self._table.version:
            candidates_df = batch_df.withColumn("part", F.lit(0)).unionByName(
                self._table.read()
            )
            self._table.commit(self._newest(candidates_df).drop("position"), batch_id)
        self.read().createOrReplaceTempView(self._view)
