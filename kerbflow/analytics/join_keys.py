"""Join key coverage: how many feed rows an inner join on each key would drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.events import is_non_empty
from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import percent
from kerbflow.operators.combine import union_feeds, union_by_name


def _ids(df: DataFrame, *keys: str) -> DataFrame:
    return df.unpivot([], list(keys), "join_key", "id")


def compute_join_key_coverage(
    orders: DataFrame,
    pings: DataFrame,
    zones: DataFrame,
    restaurants: DataFrame,
    couriers: DataFrame,
) -> DataFrame:
    """Count rows with a missing id, unmatched rows and unmatched ids per feed and join key.

    Zone, restaurant and courier ids are checked against their dimension tables, and a ping's order
    id against the order feed. Rows are pre-aggregated by id so hot or null keys don't skew the join.
    """
    feed_ids = union_feeds(
        _ids(orders, "zone_id", "restaurant_id", "courier_id"),
        _ids(pings, "zone_id", "courier_id", "order_id"),
    )
    reference_tables = {
        "zone_id": zones,
        "restaurant_id": restaurants,
        "courier_id": couriers,
        "order_id": orders,
    }
    known_ids = union_by_name(
        _ids(table, key) for key, table in reference_tables.items()
    ).distinct()

    has_id = is_non_empty("id")
    is_unmatched = has_id & F.col("known").isNull()
    rows_with_id = F.sum(F.when(has_id, F.col("count")).otherwise(0))
    unmatched_rows = F.sum(F.when(is_unmatched, F.col("count")).otherwise(0))
    metrics = alias_columns(
        total_rows=F.sum("count"),
        rows_without_id=F.sum("count") - rows_with_id,
        unmatched_rows=unmatched_rows,
        unmatched_pct=percent(unmatched_rows, rows_with_id),
        ids=F.count_if(has_id),
        unmatched_ids=F.count_if(is_unmatched),
    )
    return (
        feed_ids.groupBy("feed", "join_key", "id")
        .count()
        .join(known_ids.withColumn("known", F.lit(True)), ["join_key", "id"], "left")
        .groupBy("feed", "join_key")
        .agg(*metrics)
    )
