"""Top-N leaderboards over windowed aggregates, unioned into a single table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics import windows
from kerbflow.operators.combine import union_labelled
from kerbflow.operators.ranking import top_rows


@dataclass(frozen=True)
class Leaderboard:
    """A top-N ranking sorted by the ``descending`` columns, with ties broken by zone and segment."""

    metric: str
    descending: tuple[str, ...]
    segment: str | None = None
    size: int = 10

    def rank(self, results: DataFrame) -> DataFrame:
        segment = F.col(self.segment) if self.segment else F.lit(None).cast("string")
        entries = results.select(
            "window_start",
            "zone_id",
            segment.alias("segment"),
            F.col(self.metric).cast("double").alias("metric"),
        )
        return top_rows(
            entries, [*map(F.desc, self.descending), "zone_id", "segment"], self.size
        )


# Live leaderboards: the top entries in the latest windows.
LIVE_BOARDS = {
    "revenue": Leaderboard("total_revenue_eur", ("window_start", "metric"), "platform"),
    "cancellation": Leaderboard("cancellation_rate_pct", ("window_start", "metric")),
    "delivery": Leaderboard("avg_delivery_min", ("window_start", "metric")),
    "fleet": Leaderboard("pings_idle", ("window_start",), "vehicle_type", size=20),
}

# Leaderboards over stored results: the latest windows and the all-time worst.
HISTORY_BOARDS = {
    "revenue": Leaderboard("total_revenue_eur", ("window_start",), "platform"),
    "cancellation": Leaderboard("cancellation_rate_pct", ("metric", "window_start")),
    "delivery": Leaderboard("avg_delivery_min", ("metric", "window_start")),
    "fleet": Leaderboard("total_pings", ("window_start",), "vehicle_type"),
}


def build_board_windows(orders: DataFrame, pings: DataFrame) -> dict[str, DataFrame]:
    """Return the windowed aggregates to rank, keyed by leaderboard name."""
    return {
        "revenue": windows.revenue_windows(orders),
        "cancellation": windows.cancellation_windows(orders),
        "delivery": windows.delivery_windows(orders),
        "fleet": windows.fleet_windows(pings),
    }


def rank_boards(
    results: Mapping[str, DataFrame], boards: Mapping[str, Leaderboard]
) -> DataFrame:
    return union_labelled(
        "board", {name: b.rank(results[name]) for name, b in boards.items()}
    )
