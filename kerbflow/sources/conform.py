"""Conform legacy feed formats to the current schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructField, TimestampType

from kerbflow.feeds import NETWORK_SYMBOLS, Feed
from kerbflow.functions.clock import from_epoch_millis, utc_date

# Current column name -> legacy name used in older files.
LEGACY_COLUMN_NAMES = {"ingestion_time": "processing_time"}

# Defaults for missing values. All other columns default to null.
COLUMN_DEFAULTS = {"is_duplicate": False}

# The order feed stores these as epoch milliseconds.
DELIVERY_TIME_COLUMNS = ("estimated_delivery_time", "actual_delivery_time")


def _cast_column(source_field: StructField, target_type: DataType) -> Column:
    """Cast a column, converting between integers and timestamps as epoch milliseconds.

    A plain cast would use epoch seconds.
    """
    column = F.col(source_field.name)
    if (
        isinstance(source_field.dataType, IntegralType)
        and target_type == TimestampType()
    ):
        return from_epoch_millis(column)
    if source_field.dataType == TimestampType() and isinstance(
        target_type, IntegralType
    ):
        return F.unix_millis(column)
    return column.cast(target_type)


def conform_to_schema(df: DataFrame, feed: Feed, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, then the feed's columns with current names, types and codes.

    Missing columns are filled with their default or null, and unknown columns are dropped.
    """
    source_fields = {field.name: field for field in df.schema}
    columns = []
    for target_field in feed.schema:
        names = [
            name
            for name in (target_field.name, LEGACY_COLUMN_NAMES.get(target_field.name))
            if name in source_fields
        ]
        values = [
            _cast_column(source_fields[name], target_field.dataType) for name in names
        ]
        default = F.lit(COLUMN_DEFAULTS.get(target_field.name)).cast(
            target_field.dataType
        )
        columns.append(F.coalesce(*values, default).alias(target_field.name))
    conformed_df = df.select(*passthrough_cols, *columns)
    if "network_type" not in feed.columns:
        return conformed_df
    network_by_symbol = {symbol: network for network, symbol in NETWORK_SYMBOLS.items()}
    return conformed_df.replace(network_by_symbol, subset=["network_type"])


def has_required_fields(feed: Feed) -> Column:
    """Return a predicate that is true when all of the feed's required columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in feed.required_columns))


def with_delivery_timestamps(orders: DataFrame) -> DataFrame:
    """Convert the estimated and actual delivery time columns, if present, to timestamps."""
    delivery_cols = [name for name in DELIVERY_TIME_COLUMNS if name in orders.columns]
    return orders.withColumns(
        {name: from_epoch_millis(F.col(name)) for name in delivery_cols}
    )


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date used to partition stored feeds."""
    return df.withColumn("event_date", utc_date("event_time"))
