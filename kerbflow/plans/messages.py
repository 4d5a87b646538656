"""Jobs that read or write broker messages. Each message table represents a captured topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import COURIERS, FEEDS, ORDERS, Feed
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.combine import union_feeds
from kerbflow.operators.numbering import SLICE_ROWS, numbered
from kerbflow.plans.common import replay_tables, stream_job
from kerbflow.session import run_concurrently
from kerbflow.sources.kafka import get_configured_topic
from kerbflow.sources.messages import (
    TOPIC_PARTITIONS,
    capture_messages,
    decode_messages,
    publish_capture,
    get_rejected_messages,
)
from kerbflow.sources.storage import resolve_output_folder
from kerbflow.sources.tables import Tables
from kerbflow.streaming.analytics import start_analytics, summarise_outputs
from kerbflow.streaming.ingestion import read_landed, start_ingestion, verify_landing
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.reporting import publish_reports, build_zone_overview


def _ingest(tables: Tables, feed: Feed, out: str | None) -> DataFrame:
    with stream_job(tables.spark, "ingest", out) as job:
        start_ingestion(job, {feed: tables.stream(feed.message_table)})
        job.catch_up()
    return read_landed(job, feed).select(*feed.columns)


def ingest_order_feed(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Decode the order topic as a stream, write it to Parquet and return the ingested rows."""
    return _ingest(Tables(spark, data_dir), ORDERS, out)


def ingest_courier_feed(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Decode the courier topic as a stream, write it to Parquet and return the ingested rows."""
    return _ingest(Tables(spark, data_dir), COURIERS, out)


def ingest_both_feeds_with_restart(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Ingest both topics with a restart halfway through, and return ingested totals per zone."""
    tables = Tables(spark, data_dir)
    job = stream_job(spark, "restart", out, live=True)
    message_tables = [feed.message_table for feed in FEEDS]
    replays = replay_tables(
        job, tables, *message_tables, batches=2, clock="enqueued_at"
    )
    for max_batches in (1, None):
        with job:
            start_ingestion(
                job, {feed: replay.stream for feed, replay in zip(FEEDS, replays)}
            )
            job.play(*replays, batches=max_batches)
    return verify_landing(job)


def subscribe_live_topics(
    spark: SparkSession, data_dir: str, *, out: str | None = None, live: bool = False
) -> DataFrame:
    """Ingest new messages on both topics since the last run, and return totals per feed and zone.

    A feed is read from the broker if the session configures its topic (see
    ``get_configured_topic``), and otherwise from its captured topic in the data folder. The
    ``source`` column records which was used.

    Reading from a broker requires ``out``: the first run only checkpoints the latest offsets there,
    and later runs resume from them. A ``live`` run triggers every 5 seconds until its streams are
    stopped.
    """
    tables = Tables(spark, data_dir)
    broker_topics = {
        feed: topic for feed in FEEDS if (topic := get_configured_topic(spark, feed))
    }
    if broker_topics and not out:
        raise ValueError(
            "reading from a broker needs out, the folder that keeps its offsets"
        )
    streams = {feed: topic.subscribe(spark) for feed, topic in broker_topics.items()}
    streams |= {
        feed: tables.stream(feed.message_table)
        for feed in FEEDS
        if feed not in broker_topics
    }
    with StreamJob(
        "subscribe", resolve_output_folder(spark, out, "subscribe"), live
    ) as job:
        start_ingestion(job, streams, quarantine=True)
        job.supervise()
    is_from_broker = F.col("feed").isin(*(feed.name for feed in broker_topics))
    source = F.when(is_from_broker, "broker").otherwise("capture")
    return verify_landing(job).withColumn("source", source)


def run_analytics_from_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Compute all seven windowed outputs from the two topics, and summarise each per zone."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "analytics", out) as job:
        outputs = start_analytics(
            job, {feed: tables.stream(feed.message_table) for feed in FEEDS}
        )
        job.catch_up()
    return summarise_outputs(outputs)


def reports_from_streamed_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Run the analytics job, publish all zone reports from its windows and return an overview."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "reported", out) as job:
        start_analytics(
            job, {feed: tables.stream(feed.message_table) for feed in FEEDS}
        )
        job.catch_up()
    return build_zone_overview(publish_reports(job.folder))


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Quarantine both topics' undecodable messages, including their raw payloads.

    Return each message's metadata and rejection reason.
    """
    tables = Tables(spark, data_dir)
    rejected = (
        get_rejected_messages(tables.stream(feed.message_table), feed) for feed in FEEDS
    )
    with stream_job(spark, "messages", out) as job:
        read_quarantine = job.append(union_feeds(*rejected), "quarantine")
        job.catch_up()
    return read_quarantine().select(
        "feed", "msg_partition", "msg_offset", "enqueued_at", "reason", "value_bytes"
    )


def _capture(
    tables: Tables, feed: Feed, out: str | None, gapless: bool = False
) -> DataFrame:
    name = f"{feed.message_table}.parquet"
    input_fingerprint = f"{tables.describe_files(feed.table)} {gapless}"
    output_folder = resolve_output_folder(tables.spark, out, "messages")
    if output_folder.edition(name, input_fingerprint) != output_folder / name:
        # Consumers track offsets, so a topic cannot be overwritten or have its offsets reassigned.
        raise FileExistsError(
            f"{out} holds {name} from other input; publish to a new folder"
        )
    messages = capture_messages(tables.read(feed.table), feed, gapless=gapless)
    return publish_capture(messages, output_folder / name)


def _publish(tables: Tables, feed: Feed, out: str | None) -> DataFrame:
    messages = _capture(tables, feed, out)
    hex_cols = alias_columns(
        key_hex=F.lower(F.hex("msg_key")), value_hex=F.lower(F.hex("msg_value"))
    )
    return messages.select("event_id", *hex_cols)


def publish_order_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the order table as a captured topic, so ``out`` can be an ingestion ``data_dir``."""
    return _publish(Tables(spark, data_dir), ORDERS, out)


def publish_courier_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the ping table as a captured topic, so ``out`` can be an ingestion ``data_dir``."""
    return _publish(Tables(spark, data_dir), COURIERS, out)


def replay_topics_in_arrival_order(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Capture both feeds as topics with contiguous offsets in arrival order; list the messages."""
    tables = Tables(spark, data_dir)
    metadata_cols = ("msg_partition", "msg_offset", "enqueued_at")
    capture_tasks = [
        partial(_capture, tables, feed, out, gapless=True) for feed in FEEDS
    ]
    captured_topics = run_concurrently(spark, capture_tasks)

    def decode_topic(messages: DataFrame, feed: Feed) -> DataFrame:
        return decode_messages(
            messages, feed, *metadata_cols, fields=["zone_id", "event_id", "event_time"]
        )

    # Each zone maps to one partition with contiguous offsets, so slices can be derived from them.
    offset_bucket = F.floor(F.col("msg_offset") / SLICE_ROWS)
    is_ping = F.col("feed") == COURIERS.name
    topic_slice_id = offset_bucket * TOPIC_PARTITIONS + F.col("msg_partition")
    slice_id = topic_slice_id * len(FEEDS) + is_ping.cast("int")
    events = union_feeds(*map(decode_topic, captured_topics, FEEDS))
    ranked = numbered(
        events, ["feed", "zone_id"], ["msg_offset"], "earlier", known_slice=slice_id
    )
    return ranked.selectExpr(
        "feed",
        "zone_id",
        "earlier + 1 AS zone_position",
        *metadata_cols,
        "event_id",
        "event_time",
    )
