"""Broker partition throughput metrics for sizing topics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import percent
from kerbflow.operators.combine import union_feeds

# Broker throughput limits per partition.
MAX_MESSAGES_PER_S = 1000
MAX_BYTES_PER_S = 1_000_000


def compute_partition_load(
    order_messages: DataFrame,
    courier_messages: DataFrame,
    max_messages_per_s: int = MAX_MESSAGES_PER_S,
    max_bytes_per_s: int = MAX_BYTES_PER_S,
) -> DataFrame:
    """Compute volume and peak per-second throughput by partition, including undecodable messages.

    Messages are keyed by zone, so a hot partition reaches a limit well before its topic does.
    ``headroom`` is the factor by which a partition's traffic can grow before it reaches a limit.
    """
    message_bytes = F.zeroifnull(F.octet_length("msg_key")) + F.zeroifnull(
        F.octet_length("msg_value")
    )
    agg_exprs = alias_columns(
        messages=F.sum("messages"),
        total_bytes=F.sum("bytes"),
        peak_messages_per_s=F.max("messages"),
        peak_bytes_per_s=F.max("bytes"),
    )
    headroom = F.least(
        max_messages_per_s / F.col("peak_messages_per_s"),
        F.try_divide(F.lit(max_bytes_per_s), "peak_bytes_per_s"),
    )
    # This window holds only one row per topic partition.
    topic_total = F.sum("messages").over(Window.partitionBy("feed"))
    return (
        union_feeds(order_messages, courier_messages)
        .groupBy("feed", "msg_partition", F.unix_seconds("enqueued_at"))
        .agg(*alias_columns(messages=F.count("*"), bytes=F.sum(message_bytes)))
        .groupBy("feed", "msg_partition")
        .agg(*agg_exprs)
        .withColumns(
            {"share_pct": percent(F.col("messages"), topic_total), "headroom": headroom}
        )
    )
