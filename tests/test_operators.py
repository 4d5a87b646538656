"""Tests comparing the generic operators with brute-force results on skewed data."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.operators.combine import union_by_name
from kerbflow.operators.gaps import gap_percentiles
from kerbflow.operators.lookup import join_dimension
from kerbflow.operators.nearest import with_nearest_centre
from kerbflow.operators.numbering import numbered
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.operators.ranges import aggregate_ranges
from kerbflow.operators.ranking import top_rows
from kerbflow.operators.regions import label_regions
from kerbflow.operators.sequences import Sequences, following, previous, sum_before
from kerbflow.session import session_settings
from tests.brute_force import nearest_zone
from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import values


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["warm"] * 2 + [f"cold_{i}" for i in range(4)]
    mostly_null = [None] * 30 + [1, 2, 3]
    # All "hot" rows have the same time, so id is the only tiebreaker.
    return [
        (key, 0 if key == "hot" else rng.randrange(50), row_id, rng.choice(mostly_null))
        for row_id in range(1500)
        for key in [rng.choice(keys)]
    ]


@pytest.mark.parametrize("slice_rows", [None, 200, 3])
def test_sequence_scan_is_exact_for_any_slice_size(spark, skewed_rows, slice_rows):
    df = spark.createDataFrame(skewed_rows, "key string, time int, id int, value int")
    value = F.col("value")
    result = Sequences(df, "key", ["time", "id"], slice_rows).scan(
        df, before=previous(value), after=following(value), total=sum_before(value)
    )

    expected = []
    for _, group in itertools.groupby(sorted(skewed_rows), key=lambda row: row[0]):
        sequence = list(group)
        for index, (_, _, row_id, _) in enumerate(sequence):
            earlier = [row[3] for row in sequence[:index] if row[3]]
            later = [row[3] for row in sequence[index + 1 :] if row[3]]
            expected.append(
                (row_id, (earlier or [None])[-1], (later or [None])[0], sum(earlier))
            )
    assert values(result, "id", "before", "after", "total") == sorted(expected)


def test_only_skewed_keys_are_split_and_slices_are_balanced(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 3000).cast("string")
    )
    df = spark.range(60_000).select(key.alias("key"), "id")
    sequences = Sequences(df, "key", ["id"], slice_rows=2000)
    assert sequences.oversized_keys == ["hot"]
    assert (
        max(values(sequences.with_slice(df).groupBy("key", "_slice").count(), "count"))
        < 4000
    )


@pytest.mark.parametrize("slice_rows", [10_000, 41])
@pytest.mark.parametrize("profiled", ["true", "time > 40", "false"])
def test_row_numbers_are_exact_for_any_slice_boundaries(
    spark, skewed_rows, slice_rows, profiled
):
    df = spark.createDataFrame(skewed_rows, "key string, time int, id int, value int")
    result = numbered(
        df, ["key"], ["time", "id"], "number", df.filter(profiled), slice_rows
    )
    assert values(result, *result.columns) == [
        (*row, row_number)
        for _, group in itertools.groupby(sorted(skewed_rows), key=lambda row: row[0])
        for row_number, row in enumerate(group)
    ]


def test_known_slice_ids_are_used_as_partition_ids(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id DIV 2 AS time")
    slice_id = F.expr("time DIV 20 * 2 + key")
    result = numbered(df, ["key"], ["time"], "number", known_slice=slice_id)
    result = result.withColumn("task", F.spark_partition_id())
    expected = [
        (key, time, time, time // 20 * 2 + key)
        for key in range(2)
        for time in range(50)
    ]
    assert values(result, *result.columns) == expected


def test_duplicates_are_numbered_consecutively_and_nulls_sort_first(spark):
    times = [None] * 20 + [1] * 30 + [2]
    rows = [("a", time) for time in reversed(times)] + [(None, 1)]
    df = spark.createDataFrame(rows, "key string, time int")
    result = numbered(df, ["key"], ["time"], "number", slice_rows=4)
    assert values(result, "number", "time") == list(enumerate(times))


def test_row_numbering_splits_hot_key_into_ordered_balanced_partitions(spark):
    df = spark.range(60_000).select(
        "id", F.lit("hot").alias("key"), F.lit(0).alias("time")
    )
    result = numbered(df, ["key"], ["time", "id"], "number", slice_rows=2000)
    result = result.withColumn("task", F.spark_partition_id())
    partition_ids = [
        partition_id for _, partition_id in values(result, "number", "task")
    ]
    assert (
        partition_ids == sorted(partition_ids)
        and np.bincount(partition_ids).max() < 4000
    )


@pytest.mark.parametrize("bucket_width", [0.01, 7, 1e9])
def test_exact_percentiles_match_numpy(spark, bucket_width):
    rng = random.Random(2)
    rows = [
        ("big", rng.choice([0.0, rng.gauss(0, 50)]), rng.randint(1, 4))
        for _ in range(900)
    ]
    rows += [
        ("one", 3.5, 1),
        (None, -1.0, 1),
        (None, 4.0, 1),
        ("big", None, 9),
        ("blank", None, 1),
    ]
    quantiles = {"least": 0, "median": 0.5, "high": 0.99, "most": 1}
    df = spark.createDataFrame(rows, "key string, x double, copies int")
    result = exact_percentiles(
        df, ["key"], F.col("x"), quantiles, bucket_width, F.col("copies")
    )

    assert {row.key for row in result.collect()} == {"big", "one", None}
    for key, total, *percentiles in result.collect():
        sample = [
            x
            for k, x, weight in rows
            if k == key and x is not None
            for _ in range(weight)
        ]
        assert total == len(sample)
        assert percentiles == pytest.approx(
            np.quantile(sample, list(quantiles.values()))
        )


@pytest.mark.parametrize("max_listed_pairs", [0, 10**6], ids=["counted", "listed"])
def test_gap_percentiles_match_brute_force(spark, max_listed_pairs):
    rng, limit = random.Random(6), 300
    keys = ["crowded"] * 30 + ["a", "b", *(f"key_{i}" for i in range(30))]
    starts = [
        (rng.choice(keys), rng.choice("aab"), rng.randrange(-400, 400))
        for _ in range(300)
    ]
    ends = [(rng.choice(keys), rng.randrange(-400, 400)) for _ in range(300)]
    starts += [("alone", "one gap", 0), ("crowded", "no gap", 5000)]
    ends += [("alone", 0), ("alone", limit - 1), ("alone", limit)]
    quantiles = {"least": 0, "median": 0.5, "high": 0.9, "most": 1}

    actual = gap_percentiles(
        spark.createDataFrame(starts, "key string, group string, start bigint"),
        spark.createDataFrame(ends, "key string, end bigint"),
        limit,
        quantiles,
        max_listed_pairs,
    ).collect()
    assert {row.group for row in actual} == {"a", "b", "one gap"}
    for group, total, *percentiles in actual:
        gaps = [
            e - s for k, g, s in starts for key, e in ends if (k, g) == (key, group)
        ]
        gaps = [gap for gap in gaps if 0 < gap < limit]
        assert total == len(gaps)
        assert percentiles == pytest.approx(np.quantile(gaps, list(quantiles.values())))


def test_overlapping_range_aggregates_match_list_slicing(spark):
    rng = random.Random(3)
    amounts = {"long": [rng.randrange(10**6) for _ in range(4200)], "short": [5, 7]}
    bounds = [
        0,
        1,
        15,
        16,
        17,
        255,
        256,
        257,
        4095,
        4096,
        4200,
        *rng.sample(range(4200), 12),
    ]
    ranges = [
        ("long", start, end) for start in {*bounds} for end in {*bounds} if start <= end
    ]
    ranges += [("short", 0, 2), ("short", 1, 1), ("no items", 0, 40)]
    items = [
        (key, n, x, x) for key, series in amounts.items() for n, x in enumerate(series)
    ]

    result = aggregate_ranges(
        spark.createDataFrame(ranges, "key string, first bigint, end bigint"),
        spark.createDataFrame(
            items, "key string, ordinal bigint, total bigint, peak bigint"
        ),
        "key",
        {"total": F.sum, "peak": F.max},
    )
    expected = [
        (key, start, end, sum(segment) if segment else None, max(segment, default=None))
        for key, start, end in ranges
        for segment in [amounts.get(key, [])[start:end]]
    ]
    assert values(result, *result.columns) == sorted(expected)


def test_region_labels_match_flood_fill(spark):
    rng = random.Random(4)
    random_cells = {
        (rng.randrange(-70, 70), rng.randrange(-70, 70)) for _ in range(7000)
    }
    # A U shape whose sides join only thousands of cells away, and a diagonal through tile corners.
    u_shape = {(y, x) for y in (100, 102) for x in range(-300, 5000)} | {(101, 5000)}
    cells = random_cells | u_shape | {(2047 - step, 1024 + step) for step in range(700)}

    anchors = {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            y, x = cell = frontier.pop()
            if cell in cells and cell not in anchors:
                anchors[cell] = start
                frontier += itertools.product((y - 1, y, y + 1), (x - 1, x, x + 1))

    result = label_regions(spark.createDataFrame(list(cells), "y bigint, x bigint"))
    expected = sorted((*cell, *anchor) for cell, anchor in anchors.items())
    assert values(result, "y", "x", "anchor_y", "anchor_x") == expected


@pytest.mark.parametrize("max_inline", [256, 0], ids=["expression", "grid"])
def test_nearest_centre_matches_brute_force(spark, max_inline):
    rng = random.Random(5)
    centres = {
        f"zone_{n}": (rng.gauss(44, 0.1), rng.gauss(-28, 0.1)) for n in range(40)
    }
    centres |= {
        "a twin": centres["zone_3"],
        "date line": (10.0, 179.9),
        "pole": (89.9, 0.0),
    }
    points = [(rng.gauss(44, 0.2), rng.gauss(-28, 0.2)) for _ in range(300)]
    points += [centres["zone_3"], (10.0, -179.9), (89.9, 180.0), (-80.0, 20.0)] * 2

    result = with_nearest_centre(
        spark.createDataFrame(points, "latitude double, longitude double"),
        spark.createDataFrame(
            [(z, *pos) for z, pos in centres.items()], ["zone_id", "lat", "lon"]
        ),
        max_inline,
    )
    expected = sorted((*point, nearest_zone(point, centres)) for point in points)
    assert values(result, "latitude", "longitude", "nearest.zone_id") == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_dimension_over_broadcast_limit_uses_salted_join(spark, how):
    facts = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id % 7) AS key", "id")
    dimension = spark.range(5).selectExpr("id AS key", "-id AS detail")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = join_dimension(facts, dimension, "key", how)
        salted_df = join_dimension(
            facts, dimension, "key", how, broadcast_limit_bytes=10
        )
        assert "Broadcast" in get_physical_plan(broadcast_df)
        assert "Broadcast" not in get_physical_plan(salted_df)
        assert_same_rows(salted_df, facts.join(dimension, "key", how))
        assert_same_rows(broadcast_df, salted_df)
        assert_same_rows(
            broadcast_df,
            join_dimension(facts, dimension, "key", how, facts.limit(5), 10),
        )


def test_top_rows_assigns_distinct_positions_to_duplicates(spark):
    df = spark.createDataFrame([(1,), (9,), (9,), (5,)], "x int")
    assert values(top_rows(df, [F.desc("x")], 3), "position", "x") == [
        (1, 9),
        (2, 9),
        (3, 5),
    ]


def test_union_matches_columns_by_name(spark):
    batches = [
        spark.sql("SELECT 1 AS a, 2 AS b"),
        spark.sql("SELECT 4 AS b, 3 AS a, 5 AS c"),
    ]
    assert values(union_by_name(batches), "a", "b", "c") == [(1, 2, None), (3, 4, 5)]


@pytest.mark.parametrize("far_centres", [0, 268])
def test_nearest_centre_breaks_ties_by_smallest_id(spark, far_centres):
    points = [(40.3 + n / 3, -28.6 + n / 2) for n in range(16)]
    centres = [
        (f"{n:02} {name}", lat, lon + sign * (-1) ** n * 0.0625)
        for n, (lat, lon) in enumerate(points)
        for name, sign in [("a", 1), ("b", -1)]
    ]
    centres += [(f"far {n}", -60.0, n / 2) for n in range(far_centres)]
    result = with_nearest_centre(
        spark.createDataFrame(points, "latitude double, longitude double"),
        spark.createDataFrame(centres, "zone_id string, lat double, lon double"),
    )
    nearest_zone_ids = sorted(row.nearest.zone_id for row in result.collect())
    assert nearest_zone_ids == [f"{n:02} a" for n in range(16)]
