"""Retention jobs that bound the size of working data. The landed feeds keep the full history."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import COURIERS, RETENTION_HOURS
from kerbflow.plans import sql
from kerbflow.plans.common import stream_job
from kerbflow.sources.storage import resolve_output_folder
from kerbflow.sources.tables import Tables
from kerbflow.streaming.buffer import ReplayBuffer
from kerbflow.streaming.compaction import CompactedLog

EXPIRY_AS_OF = datetime(2025, 3, 10, 9, 30, tzinfo=UTC)


def expire_ping_buffer(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = EXPIRY_AS_OF,
    hours: int = RETENTION_HOURS,
    out: str | None = None,
) -> DataFrame:
    """Buffer new pings, expire those past the retention period, and return the rest.

    The buffer is stored at ``out``. Pings ingested more than ``hours`` (three days by default)
    before ``as_of`` expire. Expired files from this run are deleted; those from earlier runs are
    excluded from the buffer and logged for manual deletion.
    """
    ping_stream = Tables(spark, data_dir).ping_stream.select(*COURIERS.columns)
    with stream_job(spark, "buffer", out) as job:
        buffer = ReplayBuffer(job.folder, ping_stream.schema)
        job.for_each_batch(ping_stream, "pings", buffer.add)
        job.catch_up()
    buffer.expire(as_of - timedelta(hours=hours))
    return buffer.read()


EXPIRE_PING_BUFFER_SQL = f"""
SELECT * FROM {sql.PINGS} WHERE ingestion_time >= TIMESTAMP '2025-03-10 09:30:00' - INTERVAL 72 HOUR
"""


def expire_window_revisions(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compact and return the revision log, keeping only each closed window's latest revision.

    Also registers the temp view ``latest_windows`` with each window's latest values from the
    compacted log.
    """
    revision_log = CompactedLog(resolve_output_folder(spark, out, "revisions"))
    revision_log.compact(Tables(spark, data_dir).read("window_revisions"))
    compacted_df = revision_log.read()
    compacted_df.filter("is_latest").createOrReplaceTempView("latest_windows")
    return compacted_df


EXPIRE_WINDOW_REVISIONS_SQL = """
SELECT *, max(newest_event_time) OVER (PARTITION BY output) >= window_end + to_minutes(
        CASE WHEN output = 'revenue' THEN 2
            WHEN output IN ('cancellation', 'demand', 'supply') THEN 3 ELSE 5 END) AS is_closed,
    revision_id = max(revision_id)
        OVER (PARTITION BY output, window_start, window_end, zone_id, segment) AS is_latest
FROM (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(window_start)) AS window_start,
        make_timestamp(epoch_us(window_end)) AS window_end,
        make_timestamp(epoch_us(newest_event_time)) AS newest_event_time)
    FROM window_revisions)
QUALIFY is_latest OR NOT is_closed
"""
