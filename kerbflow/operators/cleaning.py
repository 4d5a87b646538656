"""Approximate and exact event deduplication, and a filter for valid deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import DELIVERED, MAX_RIDE_S
from kerbflow.functions.events import is_flagged, is_type
from kerbflow.operators.ranking import first_row_per_key


def drop_flagged_duplicates(df: DataFrame) -> DataFrame:
    """Drop rows that the producer flagged as retries. Needs no shuffle or state, but is approximate.

    Some producers flag every copy, which loses the event, and some flag none.
    """
    return df.filter(~is_flagged())


def deduplicate_events(df: DataFrame, keys: Sequence[str] = ("event_id",)) -> DataFrame:
    """Keep only the earliest ingested row for each event, regardless of its retry flag."""
    return first_row_per_key(df, keys, ["ingestion_time"])


def deduplicate_events_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_events`` and add ``copies``, the row count per event."""
    payload = F.struct(*(name for name in df.columns if name != "event_id"))
    events = df.groupBy("event_id").agg(
        F.min_by(payload, "ingestion_time").alias("first"), F.count("*").alias("copies")
    )
    return events.select("event_id", "first.*", "copies")


def valid_deliveries(
    orders: DataFrame, lower_bound_s: int = 0, upper_bound_s: int = MAX_RIDE_S
) -> DataFrame:
    """Return delivery events whose reported duration lies strictly between the bounds."""
    duration = F.col("delivery_duration_seconds")
    return orders.filter(
        is_type(DELIVERED) & (duration > lower_bound_s) & (duration < upper_bound_s)
    )
