"""Data quality and arrival latency metrics for the feeds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.analytics.windows import DELAY_QUANTILES
from kerbflow.functions.clock import MINUTE_S, slot_number
from kerbflow.functions.events import (
    arrival_delay_s,
    is_flagged,
    is_late,
    is_plausible_duration,
    is_realistic_speed,
    is_type,
)
from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import percent
from kerbflow.operators.cleaning import drop_flagged_duplicates
from kerbflow.operators.combine import union_feeds
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.sources.storage import materialize

DUPLICATE_TARGET_PCT = 1
LATE_TARGET_PCT = 5

_DELAY_BUCKET_S = 16


def quality_counts() -> dict[str, Column]:
    """Return the per-row indicators that ``data_quality`` sums. They can be pre-summed."""
    conditions = {
        "raw_rows": F.lit(True),
        "flagged_rows": is_flagged(),
        "scoped_rows": F.col("in_scope"),
        "late_rows": F.col("in_scope") & is_late(),
    }
    return {name: condition.cast("int") for name, condition in conditions.items()}


def data_quality(
    orders: DataFrame, pings: DataFrame, counted: bool = False
) -> DataFrame:
    """Check duplicate and late-arrival rates against their targets for each feed, even if empty.

    Expects raw feeds annotated by ``Scope.mark`` or, if ``counted`` is true, any rows that already
    have the ``quality_counts`` columns. Lateness is measured on in-scope rows only.
    """

    def sum_counts(name: str) -> Column:
        return F.zeroifnull(F.sum(name if counted else quality_counts()[name]))

    raw_count = sum_counts("raw_rows")
    flagged_count = sum_counts("flagged_rows")
    scoped_count = sum_counts("scoped_rows")
    late_count = sum_counts("late_rows")
    agg_exprs = alias_columns(
        raw_rows=raw_count,
        flagged_rows=flagged_count,
        duplicate_pct=percent(flagged_count, raw_count),
        duplicate_ok=percent(flagged_count, raw_count) < DUPLICATE_TARGET_PCT,
        scoped_rows=scoped_count,
        late_rows=late_count,
        late_pct=percent(late_count, scoped_count),
        late_ok=percent(late_count, scoped_count) < LATE_TARGET_PCT,
    )
    return union_feeds(orders.agg(*agg_exprs), pings.agg(*agg_exprs))


def count_edge_cases(raw_orders: DataFrame) -> DataFrame:
    """Return one row counting flagged duplicates, late arrivals and cancellations in raw orders."""
    return raw_orders.agg(
        *alias_columns(
            total_events=F.count("*"),
            duplicates=F.count_if(is_flagged()),
            late_arrivals=F.count_if(is_late()),
            cancellations=F.count_if(is_type(feeds.CANCELLED)),
        )
    )


def audit_duplicate_flags(raw_orders: DataFrame, raw_pings: DataFrame) -> DataFrame:
    """Count the events lost and duplicates missed when deduplicating by the retry flag alone."""
    event_counts = (
        union_feeds(raw_orders, raw_pings)
        .groupBy("feed", "zone_id", "event_id")
        .agg(*alias_columns(copies=F.count("*"), unflagged=F.count_if(~is_flagged())))
    )
    return event_counts.groupBy("feed", "zone_id").agg(
        *alias_columns(
            raw_rows=F.sum("copies"),
            distinct_events=F.count("*"),
            unflagged_rows=F.sum("unflagged"),
            lost_events=F.count_if(F.col("unflagged") == 0),
            surplus_rows=F.sum(F.greatest(F.col("unflagged") - 1, F.lit(0))),
        )
    )


def compute_delay_distribution(
    raw_orders: DataFrame, raw_pings: DataFrame
) -> DataFrame:
    """Compute exact percentiles and bucket counts of the arrival delay per feed and zone."""
    keys = ["feed", "zone_id"]
    delays = union_feeds(raw_orders, raw_pings).select(
        *keys, arrival_delay_s().alias("delay_s")
    )
    delay = F.col("delay_s")
    agg_exprs = {
        "max_s": F.max(delay),
        "negative_rows": F.count_if(delay < 0),
        "within_1m": F.count_if(delay.between(0, 60)),
        "within_5m": F.count_if((delay > 60) & (delay <= 300)),
        "within_15m": F.count_if((delay > 300) & (delay <= 900)),
        "over_15m": F.count_if(delay > 900),
    }
    percentiles = exact_percentiles(
        delays, keys, delay, DELAY_QUANTILES, _DELAY_BUCKET_S
    )
    counts = delays.groupBy(*keys).agg(*alias_columns(**agg_exprs))
    # An inner join would push a null filter into one branch of the percentile plan, adding a third scan.
    return percentiles.withColumnRenamed("total", "total_rows").join(
        counts, keys, "left"
    )


def estimate_late_data_loss(
    raw_orders: DataFrame,
    raw_pings: DataFrame,
    watermark_delays_min: Sequence[int] = (2, 3, 5, 15),
    window_s: int = 300,
    batch_s: int = 30,
) -> DataFrame:
    """Estimate how many late rows a windowed stream would drop under each watermark delay.

    Simulates micro-batches of ``batch_s`` seconds by ingestion time. A row is dropped if its window
    ends at or before the watermark: the latest event time of any earlier batch minus the delay.
    """
    group_cols = alias_columns(
        batch=slot_number("ingestion_time", batch_s),
        window_end_s=(slot_number("event_time", window_s) + 1) * window_s,
    )
    batch_window_counts = materialize(
        drop_flagged_duplicates(union_feeds(raw_orders, raw_pings))
        .groupBy("feed", "zone_id", *group_cols)
        .agg(
            *alias_columns(
                count=F.count("*"), newest_s=F.max(F.unix_seconds("event_time"))
            )
        )
    )
    # Window partitions hold one row per batch: a few thousand a day, regardless of feed volume.
    prior_batches = (
        Window.partitionBy("feed")
        .orderBy("batch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    event_time_progress = (
        batch_window_counts.groupBy("feed", "batch")
        .agg(F.max("newest_s").alias("newest_s"))
        .select("feed", "batch", F.max("newest_s").over(prior_batches).alias("seen_s"))
    )

    is_window_closed = F.col("window_end_s") + F.col(
        "allowance_min"
    ) * MINUTE_S <= F.col("seen_s")
    dropped_count = F.when(is_window_closed, F.col("count")).otherwise(0)
    keys = ["feed", "allowance_min", "zone_id"]
    window_counts = (
        batch_window_counts.join(event_time_progress, ["feed", "batch"])
        .withColumn("allowance_min", F.explode(F.lit(list(watermark_delays_min))))
        .groupBy(*keys, "window_end_s")
        .agg(*alias_columns(arrived=F.sum("count"), lost=F.sum(dropped_count)))
    )
    return window_counts.groupBy(*keys).agg(
        *alias_columns(
            total_rows=F.sum("arrived"),
            lost_rows=F.sum("lost"),
            lost_pct=percent(F.sum("lost"), F.sum("arrived")),
            affected_windows=F.count_if(F.col("lost") > 0),
        )
    )


def compute_plausible_zone_averages(events: DataFrame, pings: DataFrame) -> DataFrame:
    """Average prep time and speed per zone, excluding implausible values. Expects deduplicated input."""
    prep = F.col("prep_duration_seconds")
    speed = F.col("speed_kmh")
    is_valid_prep = is_plausible_duration("prep_duration_seconds")
    is_valid_speed = is_realistic_speed()
    measurements = union_feeds(events.filter(prep.isNotNull()), pings)
    return measurements.groupBy("zone_id").agg(
        *alias_columns(
            prep_kept=F.count_if(is_valid_prep),
            prep_dropped=F.count_if(~is_valid_prep),
            avg_prep_min=F.avg(F.when(is_valid_prep, prep)) / MINUTE_S,
            speed_kept=F.count_if(is_valid_speed),
            speed_dropped=F.count_if(~is_valid_speed),
            avg_speed_kmh=F.avg(F.when(is_valid_speed, speed)),
        )
    )
