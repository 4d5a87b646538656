"""Read and write Avro container files. Published file schemas are stricter than feed schemas."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from kerbflow import feeds
from kerbflow.feeds import COURIERS, ORDERS, Feed
from kerbflow.sources.avro_schema import record_schema
from kerbflow.sources.conform import (
    COLUMN_DEFAULTS,
    DELIVERY_TIME_COLUMNS,
    LEGACY_COLUMN_NAMES,
    conform_to_schema,
    has_required_fields,
    with_delivery_timestamps,
)
from kerbflow.sources.landing import load_by_date
from kerbflow.sources.loads import Loads
from kerbflow.sources.storage import Folder, scratch_tables

# The class ships with Spark itself; only its short name "avro" needs the spark-avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

COURIER_SCHEMA_VERSION = "1.0.0"

# Cancellation reasons supported by the order file schema.
PUBLISHED_REASONS = (
    "CUSTOMER_CANCELLED",
    "RESTAURANT_REJECTED",
    "NO_COURIER_AVAILABLE",
    "PAYMENT_FAILED",
    "TIMEOUT",
)


@dataclass(frozen=True)
class FileSchema:
    """A feed's export schema: ``reshape`` builds the columns, ``enums`` lists allowed symbols."""

    feed: Feed
    reshape: Callable[[DataFrame], DataFrame]
    enums: Mapping[str, Sequence[str]]

    def is_optional(self, column: str) -> bool:
        return column in self.feed.columns and self.feed.schema[column].nullable

    def fit(self, events: DataFrame) -> DataFrame:
        """Convert ``events`` to the file schema.

        An invalid enum value is set to null if the column is nullable; otherwise the row is dropped.
        """
        df = self.reshape(events.select(*self.feed.columns)).withColumnsRenamed(
            LEGACY_COLUMN_NAMES
        )
        for name, symbols in self.enums.items():
            is_valid = F.col(name).isin(*symbols)
            if self.is_optional(name):
                df = df.withColumn(name, F.when(is_valid, F.col(name)))
            else:
                df = df.filter(is_valid)
        return df

    def as_json(self, schema: StructType) -> str:
        fields = [
            StructField(c.name, c.dataType, self.is_optional(c.name)) for c in schema
        ]
        defaults = {**COLUMN_DEFAULTS, "schema_version": COURIER_SCHEMA_VERSION}
        avro_schema = record_schema(
            self.feed.record_name, StructType(fields), self.enums, defaults
        )
        return json.dumps(avro_schema)


def _order_file_columns(orders: DataFrame) -> DataFrame:
    return with_delivery_timestamps(orders).drop("customer_rating")


def _courier_file_columns(pings: DataFrame) -> DataFrame:
    versioned_df = pings.select(
        F.lit(COURIER_SCHEMA_VERSION).alias("schema_version"), "*"
    )
    return versioned_df.replace(feeds.NETWORK_SYMBOLS, subset=["network_type"])


ORDER_FILES = FileSchema(
    ORDERS,
    _order_file_columns,
    {"event_type": feeds.LIFECYCLE, "cancellation_reason": PUBLISHED_REASONS},
)

COURIER_FILES = FileSchema(
    COURIERS,
    _courier_file_columns,
    {
        "courier_status": feeds.STATUSES,
        "vehicle_type": feeds.VEHICLES,
        "network_type": (*feeds.NETWORK_SYMBOLS.values(), feeds.NO_SIGNAL),
    },
)


def export_avro(events: DataFrame, file_schema: FileSchema, target: Folder) -> None:
    """Publish ``events`` as uncompressed Avro container files that embed ``file_schema``."""
    export_df = file_schema.fit(events)
    writer = export_df.write.format(AVRO_FORMAT).options(
        avroSchema=file_schema.as_json(export_df.schema), compression="uncompressed"
    )
    target.publish(writer.save)


def read_avro(folder: Folder) -> DataFrame:
    """Read Avro files with their embedded schema. Use ``conform_to_schema`` for the feed schema."""
    return folder.spark.read.format(AVRO_FORMAT).load(folder.path)


def _reader_schema(feed: Feed) -> StructType:
    """Build a reader schema that covers the feed's fields across all file schemas.

    Spark interprets a plain long as epoch milliseconds when reading it as a timestamp.
    """
    column_types = {field.name: field.dataType for field in feed.schema}
    timestamp_cols = [
        *LEGACY_COLUMN_NAMES.values(),
        *(name for name in DELIVERY_TIME_COLUMNS if name in column_types),
    ]
    column_types |= dict.fromkeys(timestamp_cols, TimestampType())
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def import_avro(
    source: Folder, feed: Feed, target: Folder
) -> tuple[DataFrame, DataFrame]:
    """Incrementally load ``.avro`` files of any file schema from ``source`` into ``target/events``.

    Returns that table and ``target/rejected``, which holds records missing a required field along
    with their ``file_path``. A corrupt file fails the import, so no file is ever partially loaded.
    """
    reader = source.spark.read.format(AVRO_FORMAT).schema(_reader_schema(feed))
    raw_df = reader.options(pathGlobFilter="*.avro", recursiveFileLookup=True).load(
        source.path
    )
    with_path_df = raw_df.withColumn("file_path", F.col("_metadata.file_path"))
    event_loads = Loads(target / "events")
    rejected_loads = Loads(target / "rejected")
    with scratch_tables(source.spark) as store:
        records = store(
            conform_to_schema(event_loads.not_taken(with_path_df), feed, "file_path")
        )
        invalid_df = rejected_loads.not_taken(
            records.filter(~has_required_fields(feed))
        )
        rejected_loads.add(invalid_df, invalid_df.select("file_path").distinct())
        valid_df = records.filter(has_required_fields(feed)).drop("file_path")
        events = load_by_date(
            valid_df, records.select("file_path").distinct(), event_loads
        )
    return events, rejected_loads.read(invalid_df.schema)
