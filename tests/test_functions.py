"""Tests for floating-point and time zone edge cases in column expressions."""

import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kerbflow.functions import clock
from kerbflow.functions.geo import great_circle_km
from kerbflow.functions.ratios import label_by_threshold, rounded_ratio
from kerbflow.session import session_settings
from tests.rows import collect_records


def evaluate(spark, *columns):
    aliased_columns = [
        column.alias(f"c{index}") for index, column in enumerate(columns)
    ]
    return list(collect_records(spark.range(1).select(*aliased_columns))[0].values())


@pytest.mark.parametrize(
    ("numerator", "denominator", "away_from_zero", "to_even"),
    [
        (201, 200, 1.01, 1.0),
        (-201, 200, -1.01, -1.0),
        (27, 200, 0.14, 0.14),
        (1, 0, None, None),
    ],
)
def test_rounded_ratio_rounds_ties_exactly(
    spark, numerator, denominator, away_from_zero, to_even
):
    operands = F.lit(numerator), F.lit(denominator)
    actual = evaluate(
        spark, rounded_ratio(*operands, 2), rounded_ratio(*operands, 2, half_even=True)
    )
    assert actual == [away_from_zero, to_even]


def test_rounded_ratio_is_exact_for_large_operands_near_ties(spark):
    rng = random.Random(0)
    scales = [rng.randrange(10**12) for _ in range(100)]
    ratios = [
        (201 * scale + offset, 200 * scale) for scale in scales for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(ratios, "n bigint, d bigint")
    for n, d, actual in df.select(
        "n", "d", rounded_ratio(F.col("n"), F.col("d"), 2)
    ).collect():
        assert actual == math.floor(Fraction(100 * n, d) + Fraction(1, 2)) / 100


def test_value_equal_to_threshold_gets_lower_label(spark):
    labels = [
        label_by_threshold(F.lit(value), {2: "high", 1: "middle"}, "low")
        for value in (1, 1.01, 2, 2.01)
    ]
    assert evaluate(spark, *labels) == ["low", "middle", "middle", "high"]


def test_utc_helpers_ignore_session_time_zone_and_handle_pre_epoch_timestamps(spark):
    timestamp = clock.timestamp_literal(
        datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)
    )
    columns = (
        clock.utc_date(timestamp),
        clock.utc_hour(timestamp),
        clock.slot_start(timestamp, clock.HOUR_S),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        actual = evaluate(spark, *columns)
    assert actual == [date(1969, 12, 31), 23, datetime(1969, 12, 31, 23, tzinfo=UTC)]


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    timestamps = [clock.from_epoch_millis(F.lit(millis)) for millis in (1500, 2**62)]
    assert evaluate(spark, *timestamps) == [
        datetime(1970, 1, 1, 0, 0, 1, 500_000, UTC),
        None,
    ]


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        clock.timestamp_literal(datetime(2025, 3, 8))


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    coordinate_pairs = [
        (0.0, 179.5, 0.0, -179.5),
        (12.0, 30.0, -12.0, -150.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    actual = evaluate(
        spark, *(great_circle_km(*map(F.lit, pair)) for pair in coordinate_pairs)
    )
    assert actual == pytest.approx([6371 * math.pi / 180, 6371 * math.pi, 0])
