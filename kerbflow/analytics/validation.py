"""Schema validation and data quality rules for the landed feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.analytics.windows import WAITING_STEPS
from kerbflow.feeds import COURIERS, ORDERS, Feed
from kerbflow.functions.events import has_status, is_plausible_duration, is_type
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.combine import union_feeds

# This partition column is added during landing, so schema validation ignores it.
_PARTITION_COLUMN = "event_date"


class SchemaMismatchError(ValueError):
    """Raised when a table's columns do not match its feed's declared schema."""


def check_schema(df: DataFrame, feed: Feed) -> None:
    """Raise ``SchemaMismatchError`` listing any missing, unexpected or wrongly typed columns."""
    expected = {field.name: field.dataType.simpleString() for field in feed.schema}
    actual = {name: dtype for name, dtype in df.dtypes if name != _PARTITION_COLUMN}
    mismatches = [
        f"{name}: declared {expected.get(name, 'absent')}, found {actual.get(name, 'absent')}"
        for name in expected | actual
        if expected.get(name) != actual.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"the {feed.name} feed breaks its schema: {'; '.join(mismatches)}"
        )


def order_rules() -> dict[str, Column]:
    """Map each order rule name to its failure condition. A null result is not a failure."""
    return {
        "payment_method": ~F.col("payment_method").isin(*feeds.PAYMENT_METHODS),
        "platform": ~F.col("platform").isin(*feeds.PLATFORMS),
        "customer_rating": ~F.col("customer_rating").between(1, 5),
        "prep_duration_seconds": ~is_plausible_duration("prep_duration_seconds"),
        "delivery_duration_seconds": ~is_plausible_duration(
            "delivery_duration_seconds"
        ),
        "early_courier": is_type(*WAITING_STEPS) & F.col("courier_id").isNotNull(),
        "missing_actual_time": is_type(feeds.DELIVERED)
        & F.col("actual_delivery_time").isNull(),
        "missing_reason": is_type(feeds.CANCELLED)
        & F.col("cancellation_reason").isNull(),
    }


def ping_rules() -> dict[str, Column]:
    """Map each ping rule name to its failure condition. A null result is not a failure."""
    is_inactive = has_status(feeds.IDLE, feeds.OFFLINE)
    return {
        "speed_kmh": ~F.col("speed_kmh").between(0, feeds.IMPOSSIBLE_SPEED_KMH),
        "heading_degrees": ~F.col("heading_degrees").between(0, 360),
        "battery_pct": ~F.col("battery_pct").between(5, 100),
        "order_while_inactive": is_inactive & F.col("order_id").isNotNull(),
    }


def count_failures(
    df: DataFrame, rules: Mapping[str, Column], zones: DataFrame
) -> DataFrame:
    """Count failures in a single pass over ``df``: one row per rule, plus ``unknown_zone``."""
    failure_counts = {rule: F.count_if(condition) for rule, condition in rules.items()}
    per_zone_df = df.groupBy("zone_id").agg(
        *alias_columns(checked_rows=F.count("*"), **failure_counts)
    )
    known_zones_df = zones.select("zone_id", F.lit(True).alias("listed"))
    per_zone_df = per_zone_df.join(known_zones_df, "zone_id", "left").withColumn(
        "unknown_zone", F.when(F.col("listed").isNull(), F.col("checked_rows"))
    )
    rule_names = [*rules, "unknown_zone"]
    totals_df = per_zone_df.agg(
        *(F.zeroifnull(F.sum(c)).alias(c) for c in ["checked_rows", *rule_names])
    )
    per_rule_df = totals_df.unpivot("checked_rows", rule_names, "rule", "failed_rows")
    return per_rule_df.select("rule", "checked_rows", "failed_rows")


def validate_feeds(
    raw_orders: DataFrame, raw_pings: DataFrame, zones: DataFrame
) -> DataFrame:
    """Validate both schemas, then count the failures for each rule."""
    check_schema(raw_orders, ORDERS)
    check_schema(raw_pings, COURIERS)
    return union_feeds(
        count_failures(raw_orders, order_rules(), zones),
        count_failures(raw_pings, ping_rules(), zones),
    )
