"""Tests for physical plan properties that results on small datasets cannot verify."""

import re

import pytest
from pyspark.sql import functions as F

from kerbflow.analytics.prep_times import compute_prep_times
from kerbflow.feeds import ASSIGNED, PICKED_UP, PREPARING
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.plans.catalog import PLANS
from kerbflow.session import session_settings
from kerbflow.sources import storage
from kerbflow.sources.tables import Tables
from tests.compare import get_physical_plan
from tests.rows import order, orders, make_ping, values


@pytest.mark.parametrize("name", ["distinct_courier_rollup", "zone_centre_refit"])
def test_analytics_without_sql_avoid_cross_joins_and_python_udfs(
    spark, typical_dir, name
):
    plan = get_physical_plan(PLANS[name].run(spark, typical_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_lookback_filter_is_pushed_down_and_columns_are_pruned(spark, typical_dir):
    plan = get_physical_plan(PLANS["speed_anomaly_rate"].run(spark, typical_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_time", plan)
    assert "struct<event_time:timestamp,speed_kmh:double,is_duplicate:boolean>" in plan


def test_events_are_partially_deduplicated_before_shuffle(spark, typical_dir):
    plan = get_physical_plan(
        deduplicate_events(Tables(spark, typical_dir).pings).select("speed_kmh")
    )
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)
    assert "struct<event_id:string,ingestion_time:timestamp,speed_kmh:double>" in plan


@pytest.mark.parametrize(
    "name", ["revenue_windows", "cancellation_windows", "assignment_spans"]
)
def test_plan_has_single_shuffle(spark, typical_dir, name):
    assert (
        get_physical_plan(PLANS[name].run(spark, typical_dir)).count(") Exchange") == 1
    )


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("cancellation_reasons", 1),
        ("zone_spike_report", 1),
        ("feed_freshness", 1),
        ("data_quality_panel", 1),
        ("order_stage_times", 1),
        ("demand_profile", 1),
        ("prep_percentiles_by_zone", 2),
        ("ingestion_delay_distribution", 2),
    ],
)
def test_reused_subplan_is_computed_once(spark, typical_dir, name, scans):
    result = PLANS[name].run(spark, typical_dir)
    result.collect()
    plan = get_physical_plan(result)
    # Only scans that actually executed are followed by a codegen stage.
    executed_scan_pattern = (
        r"order_events.parquet\]\n(?:.+\n)+\n\(\d+\) ColumnarToRow \[codegen"
    )
    assert len(re.findall(executed_scan_pattern, plan)) == scans


def test_aqe_splits_join_skewed_by_duplicate_preparing_events(spark, folder):
    duplicates = orders(order(PREPARING)).withColumn(
        "n", F.expr("explode(sequence(1, 200000))")
    )
    pickup = orders(order(PICKED_UP, 60)).withColumn("n", F.lit(0))
    feed = folder.store(duplicates.union(pickup).repartition(8))
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_join_settings):
        total_minutes = compute_prep_times(feed).agg(F.sum("prep_min"))
        assert total_minutes.collect() == [(200_000,)]
        assert "skew=true" in get_physical_plan(total_minutes)


@pytest.mark.parametrize(
    "name", ["order_prep_times", "order_ping_join", "stream_order_ping_join"]
)
def test_join_on_hot_order_key_is_distributed_across_tasks(spark, arriving, name):
    steps = [(PREPARING, 0), (PICKED_UP, 60), (ASSIGNED, 0)] * 300
    arriving.add(
        order_events=[
            order(step, time, courier_id="courier_1") for step, time in steps
        ],
        courier_pings=[make_ping(order_id="ord_1") for _ in range(300)],
    )
    task_id = (
        F.input_file_name() if name.startswith("stream") else F.spark_partition_id()
    )
    pairs = PLANS[name].run(spark, arriving.path).select(task_id.alias("task"))
    rows_per_task = values(pairs.groupBy("task").count(), "count")
    assert sum(rows_per_task) == 300 * 300
    assert len(rows_per_task) == 8 and max(rows_per_task) < 0.3 * sum(rows_per_task)


def test_top_n_avoids_global_sort(spark, typical_dir):
    plan = get_physical_plan(
        PLANS["recent_offline_mid_delivery"].run(spark, typical_dir)
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_intermediate_tables_are_written_to_session_shared_folder(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    shared_dir = spark.conf.get(
        storage.SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_dir.removeprefix("file:") in path for path in files)


def test_cluster_without_shared_folder_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda _name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=storage.SHARED_FOLDER_SETTING):
        storage.resolve_output_folder(spark, None, "step")
