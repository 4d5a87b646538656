"""Join the order and ping streams to track each assigned order through its courier's pings.

Spark's stream-stream join pins each key to one state partition, regardless of skew. This module
instead joins each micro-batch to the other feed's recent rows as a batch join, so hot keys are
spread across the cluster and pings never enter a state store. A match is emitted when the later of
its two rows arrives, and rows too old to match are no longer read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics.trips import (
    TRACKING_HORIZON,
    join_assignments_to_pings,
    trackable_assignments,
    trackable_pings,
)
from kerbflow.feeds import ORDERS
from kerbflow.operators.combine import union_feeds, union_by_name
from kerbflow.sources.storage import scratch_tables
from kerbflow.streaming.dedupe import EventTimeDeduplicator, write_batch_to_extracts
from kerbflow.streaming.job import StreamJob

_OUTPUT_NAME = "order_pings"

_SHARED_COLUMNS = ("event_id", "order_id", "courier_id", "event_time", "ingestion_time")
_ORDER_COLUMNS = (*_SHARED_COLUMNS, "event_type", "restaurant_id", "zone_id")
_PING_COLUMNS = (*_SHARED_COLUMNS, "latitude", "longitude", "courier_status")


def _get_min_event_time_s(df: DataFrame) -> int | None:
    return df.agg(F.min(F.unix_seconds("event_time"))).first()[0]


def start_order_tracking(
    job: StreamJob, raw_orders: DataFrame, raw_pings: DataFrame
) -> Callable[[], DataFrame]:
    """Append each assignment-ping match once to ``order_pings`` and return a reader for it.

    Rows that exceed the job's allowed lateness are written to ``assignments_late`` and
    ``pings_with_order_late`` instead.
    """
    job.take_over(_OUTPUT_NAME)
    orders = raw_orders.select(*_ORDER_COLUMNS)
    positions = raw_pings.select(*_PING_COLUMNS)
    assignments = EventTimeDeduplicator(
        job, "assignments", orders, trackable_assignments
    )
    pings = EventTimeDeduplicator(job, "pings_with_order", positions, trackable_pings)
    folder = (job.folder / _OUTPUT_NAME).create()

    def get_join_inputs(
        new_assignments: DataFrame, new_pings: DataFrame, batch_id: int
    ) -> list[tuple[DataFrame, DataFrame]]:
        # The first batch contains the whole backlog, so there are no earlier rows to join.
        if batch_id == 0:
            return [(new_assignments, new_pings)]
        join_inputs = []
        if (since_s := _get_min_event_time_s(new_pings)) is not None:
            earlier_assignments = assignments.earlier(
                batch_id, since_s - int(TRACKING_HORIZON.total_seconds())
            )
            join_inputs.append(
                (new_assignments.unionByName(earlier_assignments), new_pings)
            )
        if (since_s := _get_min_event_time_s(new_assignments)) is not None:
            join_inputs.append((new_assignments, pings.earlier(batch_id, since_s)))
        return join_inputs

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        is_order = F.col("feed") == ORDERS.name
        new_assignments, new_pings = write_batch_to_extracts(
            batch, batch_id, {assignments: is_order, pings: ~is_order}
        )
        if join_inputs := get_join_inputs(new_assignments, new_pings, batch_id):
            with scratch_tables(job.spark) as store:
                joined = union_by_name(
                    join_assignments_to_pings(*pair, store=store)
                    for pair in join_inputs
                )
                (folder / f"batch={batch_id}").publish_table(joined)

    schema = join_assignments_to_pings(
        assignments.read().limit(0), pings.read().limit(0)
    ).schema
    job.for_each_batch(union_feeds(orders, positions), _OUTPUT_NAME, join_batch)
    return lambda: folder.read_table(schema)
