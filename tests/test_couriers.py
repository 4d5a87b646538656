"""Tests for iterative and approximate courier jobs, and for slicing skewed keys."""

from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from kerbflow.analytics import geography, lifecycle, telemetry, trips
from kerbflow.models.offline_risk import build_risk_examples
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.plans import couriers
from kerbflow.plans.catalog import PLANS
from kerbflow.sources.tables import Tables
from tests.brute_force import first_copies, nearest_zone
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import to_dataframe, make_ping, pings, read_rows, values


def reference_refit_centres(data_dir, iterations):
    deduplicated_pings = first_copies(read_rows(data_dir, "courier_pings"))
    points = [(row["latitude"], row["longitude"]) for row in deduplicated_pings]
    centres = {
        zone["zone_id"]: (zone["lat"], zone["lon"])
        for zone in read_rows(data_dir, "zones")
    }
    for _ in range(iterations):
        clusters = defaultdict(list)
        for point in filter(any, points):
            clusters[nearest_zone(point, centres)].append(point)
        centres |= {
            zone: tuple(map(fmean, zip(*cluster))) for zone, cluster in clusters.items()
        }
    return {
        z: pytest.approx((*centre, len(clusters[z])), abs=1e-9)
        for z, centre in centres.items()
    }


def test_refitted_centres_match_reference_k_means(spark, data_root, awkward_dir):
    for data_dir in (str(data_root / "sf0.001"), awkward_dir):
        centres_df = couriers.zone_centre_refit(spark, data_dir)
        assert {
            row.zone_id: row[1:] for row in centres_df.collect()
        } == reference_refit_centres(data_dir, 10)


def test_refit_matches_reference_when_centres_exceed_inline_limit(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    deduplicated_df = deduplicate_events(tables.pings)
    centres_df = geography.refit_zone_centres(
        deduplicated_df, tables.zones, 2, max_inline=2
    )
    assert {
        row.zone_id: row[1:] for row in centres_df.collect()
    } == reference_refit_centres(awkward_dir, 2)


def test_nearest_zone_is_null_when_zones_table_is_empty():
    result_df = geography.find_nearest_zones(
        pings(make_ping()), to_dataframe("zones", [])
    )
    assert values(result_df, "nearest_zone_id", "distance_km", "zone_matches") == [
        (None, None, None)
    ]


def test_rollup_matches_exact_ping_and_distinct_courier_counts(spark, data_dir):
    courier_ids_by_group = defaultdict(list)
    for row in read_rows(data_dir, "courier_pings"):
        if not row["is_duplicate"]:
            for period_format in ("%Y-%m-%d %H", "%Y-%m-%d", "ALL"):
                for zone in (row["zone_id"], "ALL"):
                    courier_ids_by_group[
                        zone, row["event_time"].strftime(period_format)
                    ].append(row["courier_id"])

    actual = couriers.distinct_courier_rollup(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(ids)) for key, ids in courier_ids_by_group.items()
    )
    assert all(
        row.couriers == len(set(courier_ids_by_group[row[:2]])) for row in actual
    )


def test_rollup_estimates_high_cardinality_within_three_percent():
    fleet_df = pings(make_ping()).withColumn(
        "courier_id", F.expr("explode(sequence(1, 100000))")
    )
    estimates = values(telemetry.distinct_courier_rollup(fleet_df), "couriers")
    assert estimates == pytest.approx([100_000] * 6, rel=0.03)


SEQUENCE_JOBS = {
    "gps_jump_detection": lambda tables, slice_rows: telemetry.detect_gps_jumps(
        tables.pings, slice_rows=slice_rows
    ),
    "mid_delivery_outages": lambda tables, slice_rows: telemetry.mid_delivery_outages(
        tables.pings, slice_rows
    ),
    "device_health_impact": lambda tables, slice_rows: telemetry.compute_device_health(
        tables.pings, slice_rows
    ),
    "lifecycle_violations": lambda tables, slice_rows: lifecycle.lifecycle_violations(
        tables.orders, slice_rows
    ),
    "trip_travel_metrics": lambda tables, slice_rows: trips.trip_travel_metrics(
        tables.orders, tables.pings, slice_rows
    ),
}


@pytest.mark.parametrize("name", SEQUENCE_JOBS)
def test_key_slicing_preserves_job_results(spark, awkward_dir, name):
    sliced_df = SEQUENCE_JOBS[name](Tables(spark, awkward_dir), 4)
    assert_same_rows(sliced_df, run_duckdb_query(awkward_dir, PLANS[name].sql))


def test_key_slicing_preserves_risk_examples(spark, awkward_dir):
    pings_df = Tables(spark, awkward_dir).pings
    assert_same_rows(
        build_risk_examples(pings_df, slice_rows=4), build_risk_examples(pings_df)
    )
