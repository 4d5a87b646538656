"""Encode and decode broker messages, each a headerless Avro record keyed by zone.

Supports batch and streaming DataFrames. Uses Spark's ``from_avro`` and ``to_avro`` when the
spark-avro package is installed, and falls back to vectorised Arrow UDFs otherwise.
"""

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from py4j.java_gateway import JavaClass
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro, to_avro
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.feeds import Feed
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.numbering import numbered
from kerbflow.sources import avro_batches
from kerbflow.sources.avro_schema import wire_schema
from kerbflow.sources.storage import Folder

# Pickle the codec by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_batches)

TOPIC_PARTITIONS = 4


def has_avro_connector(spark: SparkSession) -> bool:
    return isinstance(
        spark._jvm.org.apache.spark.sql.avro.AvroDataToCatalyst, JavaClass
    )


def _with_decoded_record(
    messages: DataFrame, feed: Feed, fields: Sequence[str]
) -> DataFrame:
    """Add a ``record`` struct containing at least ``fields``, or null if decoding fails."""
    if has_avro_connector(messages.sparkSession):
        record = from_avro(
            "msg_value", json.dumps(wire_schema(feed)), {"mode": "PERMISSIVE"}
        )
    else:
        schema = to_arrow_schema(feed.schema)
        enums = dict(feed.enums)

        # Return only the requested fields: Spark cannot prune UDF output and would convert it all.
        @F.arrow_udf(StructType([feed.schema[name] for name in fields]).toNullable())
        def decode(values: pa.Array) -> pa.Array:
            records = avro_batches.decode_batch(values, schema, enums)
            field_arrays = [records.field(name) for name in fields]
            return pa.StructArray.from_arrays(
                field_arrays, fields, mask=records.is_null()
            )

        record = decode("msg_value")
    # The generator blocks predicate pushdown, so downstream filters do not decode the message again.
    return messages.withColumn("record", F.explode_outer(F.array(record)))


def decode_messages(
    messages: DataFrame,
    feed: Feed,
    *passthrough_cols: str,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``passthrough_cols`` and the feed's columns for each decodable message.

    Trailing bytes are ignored. ``fields`` selects a subset of the feed's columns and must include
    ``event_id``.
    """
    fields = fields or feed.columns
    decoded_df = _with_decoded_record(messages, feed, fields)
    events = decoded_df.select(
        *passthrough_cols, *(f"record.{name}" for name in fields)
    )
    return events.where(F.col("event_id").isNotNull())


def get_rejected_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the messages that ``decode_messages`` skips, with ``reason`` and ``value_bytes``."""
    size = F.octet_length("msg_value")
    reason = F.when(size.isNull(), "null_value").when(size == 0, "empty_value")
    rejected_df = _with_decoded_record(messages, feed, ["event_id"]).where(
        F.col("record.event_id").isNull()
    )
    return rejected_df.select(
        *messages.columns,
        *alias_columns(reason=reason.otherwise("undecodable"), value_bytes=size),
    )


def _encode_avro(spark: SparkSession, feed: Feed) -> Column:
    if has_avro_connector(spark):
        return to_avro(F.struct(*feed.columns), json.dumps(wire_schema(feed)))
    schema = to_arrow_schema(feed.schema)
    enums = dict(feed.enums)

    @F.arrow_udf("binary")
    def encode(*columns: pa.Array) -> pa.Array:
        return avro_batches.encode_batch(columns, schema, enums)

    return encode(*feed.columns)


def _filter_encodable(events: DataFrame, feed: Feed) -> DataFrame:
    not_null_checks = [F.col(name).isNotNull() for name in feed.required_columns]
    enum_checks = [F.col(name).isin(*symbols) for name, symbols in feed.enums.items()]
    return events.where(reduce(and_, not_null_checks + enum_checks))


def _build_key_value_columns(spark: SparkSession, feed: Feed) -> dict[str, Column]:
    return {
        "msg_key": F.col("zone_id").cast("binary"),
        "msg_value": _encode_avro(spark, feed),
    }


def encode_messages(events: DataFrame, feed: Feed) -> DataFrame:
    """Add ``msg_key`` and ``msg_value``, dropping rows that violate the wire schema."""
    return _filter_encodable(events, feed).withColumns(
        _build_key_value_columns(events.sparkSession, feed)
    )


def capture_messages(
    events: DataFrame,
    feed: Feed,
    num_partitions: int = TOPIC_PARTITIONS,
    gapless: bool = False,
) -> DataFrame:
    """Encode a batch of events as a topic capture, which ingestion can read instead of a broker.

    Rows and offsets are ordered by ``ingestion_time``, then ``event_id``. The ``event_id`` column
    is retained so that a message can be traced without decoding it. With ``gapless``, offsets are
    contiguous from 0 in each partition, which costs an extra scan and a sort within each task, but
    no second shuffle.
    """
    order_by = ["ingestion_time", "event_id"]
    partition_id = F.pmod(F.hash("zone_id"), num_partitions)
    partitioned_df = _filter_encodable(events, feed).withColumn(
        "msg_partition", partition_id
    )
    if gapless:
        partitioned_df = numbered(
            partitioned_df, ["msg_partition"], order_by, "msg_offset", profile=events
        )
        partitioned_df = partitioned_df.sortWithinPartitions(
            "ingestion_time", "msg_offset"
        )
    else:
        partitioned_df = partitioned_df.orderBy(*order_by).withColumn(
            "msg_offset", F.monotonically_increasing_id()
        )
    key_value_cols = _build_key_value_columns(events.sparkSession, feed)
    message_cols = alias_columns(enqueued_at=F.col("ingestion_time"), **key_value_cols)
    return partitioned_df.select(
        "msg_offset", "msg_partition", *message_cols, "event_id"
    )


def publish_capture(messages: DataFrame, target: Folder) -> DataFrame:
    """Write ``capture_messages`` output so that its files stream in order, and read it back."""

    def write(path: str) -> None:
        # Parquet encodings do not shrink opaque bytes, so size depends on the compression codec.
        messages.write.parquet(path, compression="zstd")
        Folder(target.spark, path).date_files_by_name()

    target.publish(write)
    return target.read_table(messages.schema)
