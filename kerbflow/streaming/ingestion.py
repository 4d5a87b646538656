"""Ingestion of broker messages into one Parquet folder per feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kerbflow.feeds import COURIERS, DELIVERED, DELIVERING, ORDERS, Feed
from kerbflow.functions.events import has_status, is_type
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.combine import union_feeds
from kerbflow.sources.conform import with_event_date
from kerbflow.sources.messages import decode_messages, get_rejected_messages
from kerbflow.sources.tables import stream_parquet
from kerbflow.streaming.job import RAW_TRIGGER_INTERVAL, StreamJob


def start_ingestion(
    job: StreamJob, topics: Mapping[Feed, DataFrame], quarantine: bool = False
) -> None:
    """Write each feed to Parquet, partitioned by ``event_date``, keeping duplicates and late rows.

    Folders are named after the feeds' tables, so ``Tables`` can read the job's folder directly.
    Undecodable messages are skipped; with ``quarantine`` they are written to ``<feed>_quarantine``.
    """
    for feed, messages_df in topics.items():
        events_df = with_event_date(decode_messages(messages_df, feed))
        job.append(
            events_df, _output(feed), RAW_TRIGGER_INTERVAL, partition_by=["event_date"]
        )
        if quarantine:
            job.append(
                get_rejected_messages(messages_df, feed), f"{feed.name}_quarantine"
            )


def _output(feed: Feed) -> str:
    return f"{feed.table}.parquet"


def _landed_schema(feed: Feed) -> StructType:
    return StructType([*feed.schema, StructField("event_date", DateType())])


def read_landed(job: StreamJob, feed: Feed) -> DataFrame:
    """Read the rows ingested so far, ignoring files from uncommitted batches."""
    return (job.folder / _output(feed)).read_table(_landed_schema(feed))


def stream_landed(job: StreamJob, feed: Feed) -> DataFrame:
    """Read the ingested feed as a stream, so downstream queries need not decode it again."""
    return stream_parquet(job.folder / _output(feed), _landed_schema(feed))


def verify_landing(job: StreamJob) -> DataFrame:
    """Return counts and the latest event time of the ingested data per feed and zone."""
    events_df = union_feeds(
        read_landed(job, ORDERS).withColumn("delivery", is_type(DELIVERED)),
        read_landed(job, COURIERS).withColumn("delivery", has_status(DELIVERING)),
    )
    return events_df.groupBy("feed", "zone_id").agg(
        *alias_columns(
            landed_rows=F.count("*"),
            distinct_events=F.count_distinct("event_id"),
            delivery_rows=F.count_if("delivery"),
            newest_event_time=F.max("event_time"),
        )
    )
