"""Tests for windowed streams: watermarks, late data, live views, restarts and approximations."""

import json
import math
import re
from collections import defaultdict
from datetime import timedelta
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from kerbflow.feeds import COURIERS, FEEDS, ORDERS, PLACED
from kerbflow.plans import messages, reports, stream_windows, windows
from kerbflow.streaming import analytics, monitors
from kerbflow.streaming.ingestion import start_ingestion, stream_landed
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.window_outputs import WindowOutput
from tests import plain_avro
from tests.compare import assert_same_rows, run_duckdb_query
from tests.rows import (
    HOUR,
    MINUTE,
    NOON,
    at,
    order,
    make_ping,
    read_rows,
    collect_records,
    make_duplicate,
    values,
)

METRIC_SQL = {
    analytics.REVENUE: windows.REVENUE_WINDOWS_SQL,
    analytics.CANCELLATION: windows.CANCELLATION_WINDOWS_SQL,
    analytics.DELIVERY: windows.DELIVERY_WINDOWS_SQL,
    analytics.DELIVERY_SERIES: windows.DELIVERY_TIME_SERIES_SQL,
    analytics.DEMAND: windows.DEMAND_WINDOWS_SQL,
    analytics.FLEET: windows.FLEET_WINDOWS_SQL,
    analytics.SUPPLY: windows.SUPPLY_WINDOWS_SQL,
}


def make_metric_rows(time):
    """Build input rows that contribute to every metric, keyed by table name."""
    delivery = order("ORDER_DELIVERED", time, delivery_duration_seconds=600)
    return {
        "order_events": [order(PLACED, time), delivery],
        "courier_pings": [make_ping(time=time)],
    }


@pytest.mark.parametrize(
    ("metric", "minutes"),
    list(zip(analytics.METRICS, [2, 3, 5, 5, 3, 5, 3])),
    ids=[metric.name for metric in analytics.METRICS],
)
def test_window_closes_exactly_when_watermark_reaches_window_end(
    arriving, tables, live_job, metric, minutes
):
    metric_df = metric.compute(tables.stream(metric.feed.table))
    append_output = WindowOutput(
        live_job, "appended", metric_df, metric.keys
    ).store_closed()
    update_output = WindowOutput(
        live_job, "revised", metric_df, metric.keys
    ).store_and_publish()
    for time, closed_windows in [
        (-1, 0),
        (minutes * MINUTE - 0.001, 0),
        (minutes * MINUTE, 1),
    ]:
        arriving.add(**make_metric_rows(time))
        live_job.catch_up()
        assert append_output.closed().count() == closed_windows
        assert update_output.closed().collect() == append_output.closed().collect()


def test_open_windows_survive_restarts_and_closed_windows_are_immutable(
    arriving, tables, job
):
    def run_job(*minutes):
        arriving.add(order_events=[order(time=minute * MINUTE) for minute in minutes])
        output = analytics.REVENUE.output(job, tables.order_stream)
        output.store_and_publish()
        job.catch_up()
        return output

    def collect_counts(df):
        return values(df, "window_start", "order_count")

    assert collect_counts(run_job(0, 1).latest()) == [(NOON, 2)]
    assert collect_counts(run_job(2, 0).closed()) == []
    assert collect_counts(run_job(30).closed()) == [(NOON, 4)]
    output = run_job(3, 31)
    status = job.status()[0]
    assert (status.name, status.input_rows, status.dropped_as_late) == (
        "test_revenue",
        2,
        1,
    )
    assert status.watermark == "2025-03-08T12:29:00.000Z"
    assert collect_counts(output.closed()) == [(NOON, 4)]
    assert collect_counts(output.latest()) == [(NOON, 4), (at(30 * MINUTE), 2)]

    output.skip_closed_revisions()
    assert collect_counts(output.latest()) == [(NOON, 4), (at(30 * MINUTE), 2)]
    assert set(re.findall(r"revision=(\d)", str(output.latest().inputFiles()))) == {
        "4",
        "6",
    }


def test_closed_window_revisions_expire_without_changing_results(
    arriving, tables, live_job
):
    output = analytics.DEMAND.output(live_job, tables.order_stream).store_and_publish()
    for time in (0, 1, HOUR):
        arriving.add(order_events=[order(time=time)])
        live_job.catch_up()
    for expected_revisions in (3, 1):
        output.skip_closed_revisions()
        assert output.revisions().count() == expected_revisions
        assert values(output.latest(), "orders_waiting") == [1, 2]


def test_store_and_publish_rejects_folder_used_by_append_mode_query(tables, job):
    analytics.DEMAND.output(job, tables.order_stream).store_closed()
    job.catch_up()
    with pytest.raises(ValueError, match="another folder"):
        analytics.DEMAND.output(job, tables.order_stream).store_and_publish()


def test_analytics_job_runs_one_stateful_query_per_metric(tables, live_job):
    analytics.start_metrics(
        live_job, {feed: tables.stream(feed.table) for feed in FEEDS}
    )
    assert live_job.running() == [f"test_{metric.name}" for metric in analytics.METRICS]


def test_batch_reprocessed_after_crash_is_counted_exactly_once(arriving, tables, job):
    def run_job():
        arriving.add(order_events=[order()])
        output = analytics.REVENUE.output(job, tables.order_stream).publish_revisions()
        job.catch_up()
        return values(output.revisions(), "revision", "order_count")

    run_job()
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit in Path(job.progress("revenue_revisions").path, "commits").iterdir():
        commit.unlink()
    assert run_job() == [(0, 1), (1, 2)]


def test_live_job_triggers_ingestion_every_5s_and_window_writes_every_30s(
    tables, folder, monkeypatch
):
    intervals = []
    original_trigger = DataStreamWriter.trigger

    def record_trigger(writer, **kwargs):
        intervals.append(kwargs["processingTime"])
        return original_trigger(writer, **kwargs)

    monkeypatch.setattr(DataStreamWriter, "trigger", record_trigger)
    with StreamJob("test", folder, live=True, state_partitions=2) as job:
        start_ingestion(job, {ORDERS: tables.stream(ORDERS.message_table)})
        analytics.REVENUE.output(job, stream_landed(job, ORDERS)).store_and_publish()
    assert intervals == ["5 seconds", "30 seconds"]


def test_latest_values_are_queryable_by_view_name_while_running(
    spark, arriving, tables, live_job
):
    analytics.DEMAND.output(live_job, tables.order_stream).publish_revisions()
    assert spark.table("test_demand").count() == 0
    for total in (1, 2):
        arriving.add(order_events=[order()])
        live_job.catch_up()
        assert values(spark.table("test_demand"), "orders_waiting") == [total]
    assert live_job.running() == ["test_demand_revisions"]


def test_replacement_output_reads_latest_revision_from_previous_query(
    arriving, tables, live_job
):
    analytics.DEMAND.output(live_job, tables.order_stream).publish_revisions()
    replacement = analytics.DEMAND.output(live_job, tables.order_stream)
    arriving.add(order_events=[order()])
    live_job.catch_up()
    assert values(replacement.publish_revisions().latest(), "orders_waiting") == [1]


def test_zone_health_counts_distinct_couriers_across_restarts_and_tolerates_idle_feed(
    arriving, tables, job
):
    def run_job(**rows_by_table):
        arriving.add(**rows_by_table)
        output = monitors.start_zone_health(
            job, tables.order_stream, tables.ping_stream
        )
        job.catch_up()
        first_window, *_ = values(
            output.latest(), "window_start", "orders_waiting", "couriers_available"
        )
        return first_window[1:]

    assert run_job(order_events=[order(), order(), order(time=HOUR)]) == (2, 0)
    assert run_job(order_events=[order(time=2 * HOUR)]) == (2, 0)
    assert run_job(courier_pings=[make_ping()]) == (2, 1)
    assert run_job(
        courier_pings=[make_ping(time=15), make_ping(courier_id="courier_2")]
    ) == (2, 2)


def test_duplicate_placement_after_restart_does_not_double_count_revenue(
    arriving, tables, job
):
    placement = order(is_duplicate=True)
    for rows in (
        [placement],
        [make_duplicate(placement, 90, is_duplicate=False), order(time=100)],
    ):
        arriving.add(order_events=rows)
        output = monitors.start_placed_revenue(job, tables.order_stream)
        job.catch_up()
    assert values(output.latest(), "orders_placed", "revenue_cents") == [(2, 2000)]


@pytest.mark.parametrize(
    ("run", "metric", "estimate"),
    [
        (stream_windows.stream_fleet_windows, analytics.FLEET, "unique_couriers"),
        (stream_windows.stream_supply_windows, analytics.SUPPLY, "couriers_available"),
    ],
    ids=["fleet", "supply"],
)
def test_approx_courier_counts_are_within_tolerance_and_other_columns_exact(
    spark, data_dir, run, metric, estimate
):
    sort_keys = [(name, "ascending") for name in ("window_start", *metric.keys)]
    actual = run(spark, data_dir).toArrow().sort_by(sort_keys)
    expected = run_duckdb_query(data_dir, METRIC_SQL[metric]).sort_by(sort_keys)
    assert_same_rows(actual.drop_columns(estimate), expected.drop_columns(estimate))
    approx_counts = actual[estimate].to_pylist()
    assert min(approx_counts) > 0
    assert approx_counts == pytest.approx(
        expected[estimate].to_pylist(), rel=0.15, abs=2
    )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delays = defaultdict(list)
    for feed in FEEDS:
        for row in read_rows(data_dir, feed.table):
            ingestion_time = row["ingestion_time"]
            window_start = ingestion_time - (ingestion_time - NOON) % timedelta(
                minutes=15
            )
            delays[feed.name, window_start].append(
                (ingestion_time - row["event_time"]).total_seconds()
            )

    actual = collect_records(stream_windows.stream_delay_percentiles(spark, data_dir))
    assert len(actual) == len(delays)
    for row in actual:
        sorted_delays = sorted(delays[row["feed"], row["window_start"]])
        expected = (
            len(sorted_delays),
            sum(delay > 60 for delay in sorted_delays),
            sorted_delays[-1],
        )
        assert (row["total_rows"], row["late_rows"], row["max_s"]) == expected
        for name, quantile in [("p50_s", 0.5), ("p90_s", 0.9), ("p99_s", 0.99)]:
            min_rank = max(math.floor((quantile - 0.005) * len(sorted_delays)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(sorted_delays)) + 1,
                len(sorted_delays),
            )
            assert (
                sorted_delays[min_rank - 1] <= row[name] <= sorted_delays[max_rank - 1]
            )


def test_replay_counts_all_on_time_rows_and_writes_each_window_once(spark, data_dir):
    watermark_delay = timedelta(minutes=2)
    window_size = timedelta(minutes=5)
    events = [
        row for row in read_rows(data_dir, ORDERS.table) if not row["is_duplicate"]
    ]
    events.sort(key=lambda row: row["ingestion_time"])
    on_time_amounts = defaultdict(list)
    all_amounts = defaultdict(list)
    max_event_time = events[0]["event_time"]
    for _, ingestion_group in groupby(events, key=lambda row: row["ingestion_time"]):
        ingestion_group = list(ingestion_group)
        max_event_time = max(
            max_event_time, *(row["event_time"] for row in ingestion_group)
        )
        for row in ingestion_group:
            window_start = row["event_time"] - (row["event_time"] - NOON) % window_size
            key = (window_start, row["zone_id"], row["platform"])
            all_amounts[key].append(row["order_value_cents"])
            if max_event_time - row["event_time"] < watermark_delay:
                on_time_amounts[key].append(row["order_value_cents"])

    rows = collect_records(
        stream_windows.replay_revenue_with_late_cutoff(spark, data_dir, batches=5)
    )
    rows_by_key = {
        (row["window_start"], row["zone_id"], row["platform"]): row for row in rows
    }
    closed_keys = {
        key
        for key in all_amounts
        if key[0] + window_size <= max_event_time - watermark_delay
    }
    assert len(rows_by_key) == len(rows)
    assert closed_keys & on_time_amounts.keys() <= rows_by_key.keys() <= closed_keys
    for key, row in rows_by_key.items():
        assert len(on_time_amounts[key]) <= row["order_count"] <= len(all_amounts[key])
        if row["order_count"] == len(all_amounts[key]):
            assert row["total_revenue_eur"] == sum(all_amounts[key]) / 100
    assert sum(row["order_count"] for row in rows) < sum(
        len(all_amounts[key]) for key in closed_keys
    )


def test_change_feed_includes_every_revision_of_six_outputs(spark, arriving):
    for time in (0, 10):
        arriving.add(**make_metric_rows(time))
    changes_df = stream_windows.live_window_change_feed(spark, arriving.path)
    outputs = ["cancellation", "delivery", "demand", "fleet", "revenue", "supply"]
    revisions_df = changes_df.select("output", "revision").distinct()
    assert values(revisions_df, "output", "revision") == [
        (o, n) for o in outputs for n in (0, 1)
    ]
    revenue = values(
        changes_df.filter("output = 'revenue'"), "revision", "segment", "measures"
    )
    assert [
        (segment, json.loads(measures)["order_count"])
        for _, segment, measures in revenue
    ] == [
        ("IOS", 2),
        ("IOS", 4),
    ]


def add_decoded_messages(data_dir, arriving):
    for feed in (ORDERS, COURIERS):
        payloads = (
            message["msg_value"] for message in read_rows(data_dir, feed.message_table)
        )
        arriving.add(
            **{feed.table: filter(None, (plain_avro.decode(p, feed) for p in payloads))}
        )


def test_reports_from_streamed_windows_match_reports_from_source_feeds(
    spark, data_dir, arriving, folder
):
    def read_report(report_name):
        return spark.read.parquet((folder / "reports/run=1" / report_name).path)

    add_decoded_messages(data_dir, arriving)
    overview = collect_records(
        messages.reports_from_streamed_windows(spark, data_dir, out=folder.path)
    )
    closed_windows_join = f"({stream_windows.STREAM_DELIVERY_TIME_SERIES_SQL}) USING (window_start, zone_id)"
    spikes_sql = f"SELECT * FROM ({reports.DELIVERY_SPIKES_SQL}) SEMI JOIN {closed_windows_join} WHERE is_anomaly"
    assert_same_rows(
        read_report("delivery_spikes"), run_duckdb_query(arriving.path, spikes_sql)
    )
    assert_same_rows(
        read_report("delivery_summary"),
        run_duckdb_query(arriving.path, reports.DELIVERY_SUMMARY_SQL),
    )

    queries_by_column = {
        "total_revenue_eur": reports.REVENUE_ZONE_REPORT_SQL,
        "cancellation_rate_pct": reports.CANCELLATION_SUMMARY_SQL,
        "total_delivered": reports.DELIVERY_SUMMARY_SQL,
        "low_battery": reports.FLEET_ZONE_REPORT_SQL,
        "avg_orders_waiting": reports.DEMAND_SUPPLY_HEALTH_SQL,
        "avg_couriers_available": reports.DEMAND_SUPPLY_HEALTH_SQL,
        "anomaly_count": f"SELECT zone_id, count(*) AS anomaly_count FROM ({spikes_sql}) GROUP BY 1",
    }
    for column, query in queries_by_column.items():
        actual = {row["zone_id"]: row[column] for row in overview}
        expected = {
            row["zone_id"]: row[column]
            for row in run_duckdb_query(arriving.path, query).to_pylist()
        }
        tolerance = (
            {"rel": 0.15, "abs": 2} if column == "avg_couriers_available" else {}
        )
        assert actual == pytest.approx(dict.fromkeys(actual, 0) | expected, **tolerance)


def test_analytics_job_matches_sql_metrics_over_decoded_messages(
    spark, data_dir, arriving, folder
):
    add_decoded_messages(data_dir, arriving)
    summary_sql = " UNION ALL ".join(
        f"""SELECT '{metric.name}' AS output, zone_id, count(*) AS window_rows,
            sum({metric.events})::BIGINT AS counted_events, min(window_start) AS first_window_start,
            max(window_start) AS last_window_start FROM ({query}) GROUP BY zone_id"""
        for metric, query in METRIC_SQL.items()
    )
    for _ in range(2):
        summary_df = messages.run_analytics_from_messages(
            spark, data_dir, out=folder.path
        )
        assert_same_rows(summary_df, run_duckdb_query(arriving.path, summary_sql))

    for metric, query in METRIC_SQL.items():
        view_df = spark.table(f"analytics_{metric.name}").drop(
            "unique_couriers", "couriers_available"
        )
        assert_same_rows(
            view_df, run_duckdb_query(arriving.path, query).select(view_df.columns)
        )
