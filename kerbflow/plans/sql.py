"""DuckDB SQL fragments shared by the job queries. Timestamps are timezone-naive UTC."""

from kerbflow.feeds import LIFECYCLE


def _with_utc_timestamps(table: str) -> str:
    return f"""(SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(ingestion_time)) AS ingestion_time) FROM {table})"""


def _deduplicate_events(relation: str) -> str:
    return f"""(SELECT * FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time) = 1)"""


ORDERS = _with_utc_timestamps("order_events")
PINGS = _with_utc_timestamps("courier_pings")

UNFLAGGED_ORDERS = f"(SELECT * FROM {ORDERS} WHERE NOT is_duplicate)"
UNFLAGGED_PINGS = f"(SELECT * FROM {PINGS} WHERE NOT is_duplicate)"

DISTINCT_ORDERS = _deduplicate_events(ORDERS)
DISTINCT_PINGS = _deduplicate_events(PINGS)

AS_OF = "TIMESTAMP '2025-03-08 19:30:00'"
IN_LOOKBACK = f"(NOT is_duplicate AND event_time >= {AS_OF} - INTERVAL 24 HOUR)"
RECENT_ORDERS = f"(SELECT * FROM {ORDERS} WHERE {IN_LOOKBACK})"
RECENT_PINGS = f"(SELECT * FROM {PINGS} WHERE {IN_LOOKBACK})"

BOTH_FEEDS = f"""(SELECT 'orders' AS feed, * FROM {ORDERS}
    UNION ALL BY NAME SELECT 'couriers' AS feed, * FROM {PINGS})"""

LIFECYCLE_STEP = f"list_position({list(LIFECYCLE)}, event_type)"
HAS_FIX = "NOT (latitude = 0 AND longitude = 0)"
COURIER_WINDOW_SPEC = "(PARTITION BY courier_id ORDER BY event_time, event_id)"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


DELAY_S = seconds_between("event_time", "ingestion_time")


def window_start(minutes: int, time_col: str = "event_time") -> str:
    return f"time_bucket(INTERVAL {minutes} MINUTE, {time_col})"


def windowed(relation: str, minutes: int, slide: int | None = None) -> str:
    """Add ``window_start`` and ``window_end``, emitting each row once per window it falls in."""
    slide = slide or minutes
    return f"""(SELECT *, {window_start(slide)} - to_minutes(shift) AS window_start,
        window_start + INTERVAL {minutes} MINUTE AS window_end
        FROM (SELECT *, unnest(range(0, {minutes}, {slide})) AS shift FROM {relation}))"""


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio of integers, rounded half away from zero in integer arithmetic."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)"
    return (
        f"(sign({n}) * ((2 * abs({n}) * {10**scale} + {d}) // (2 * {d})) / {10**scale})"
    )


def rounded_ratio_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Like ``rounded_ratio``, but round half to even. The ratio must be non-negative."""
    n = f"(({numerator})::HUGEINT * {10**scale})"
    d = f"({denominator})"
    round_up = f"(2 * ({n} % {d}) + ({n} // {d}) % 2 > {d})::INT"
    return f"(({n} // {d} + {round_up}) / {10**scale})"


def rounded_mean(int_expr: str, scale: int, per: int = 1) -> str:
    return rounded_ratio(f"sum({int_expr})", f"count({int_expr}) * {per}", scale)


def mean_of_rounded(metric_col: str, scale: int) -> str:
    """Build SQL for the rounded mean of a column with at most two decimal places."""
    return rounded_mean(f"round({metric_col} * 100)::BIGINT", scale, per=100)


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""
