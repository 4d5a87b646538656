"""Sessionization of each courier's online pings by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import DELIVERING, MAX_PING_GAP_S, OFFLINE
from kerbflow.functions.clock import seconds_between, slot_number
from kerbflow.functions.events import has_status
from kerbflow.functions.naming import alias_columns


def preaggregate_pings(pings: DataFrame, gap_s: int = MAX_PING_GAP_S) -> DataFrame:
    """Aggregate deduplicated pings per courier and ``gap_s`` time bucket, excluding offline pings.

    Pings in the same bucket always belong to the same session. The output has at most one row per
    courier and bucket, regardless of the device's ping rate.
    """
    agg_exprs = alias_columns(
        first_ping=F.min("event_time"),
        last_ping=F.max("event_time"),
        pings=F.count("*"),
        delivering_pings=F.count_if(has_status(DELIVERING)),
    )
    slot = slot_number("event_time", gap_s).alias("slot")
    return (
        pings.filter(~has_status(OFFLINE))
        .groupBy("courier_id", slot)
        .agg(*agg_exprs)
        .drop("slot")
    )


def courier_sessions(pings: DataFrame, gap_s: int = MAX_PING_GAP_S) -> DataFrame:
    """Group deduplicated pings into sessions. A gap of exactly ``gap_s`` does not end a session."""
    window_duration_s = (
        seconds_between("first_ping", "last_ping").cast("decimal(18,6)") + gap_s
    )
    window = F.session_window("first_ping", F.make_interval(secs=window_duration_s))
    sessions = (
        preaggregate_pings(pings, gap_s)
        .groupBy("courier_id", window)
        .agg(
            *alias_columns(
                pings=F.sum("pings"), delivering_pings=F.sum("delivering_pings")
            )
        )
    )
    return add_session_bounds(sessions, gap_s)


def add_session_bounds(sessions: DataFrame, gap_s: int) -> DataFrame:
    """Replace ``session_window``, which includes the trailing gap, with first and last ping times."""
    return sessions.select(
        "courier_id",
        F.col("session_window.start").alias("session_start"),
        (F.col("session_window.end") - timedelta(seconds=gap_s)).alias("session_end"),
        "pings",
        "delivering_pings",
    )
