"""Tests for event streams across micro-batches, restarts and failures."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.analytics.state import COURIER_STATE, ORDER_STATE
from kerbflow.feeds import ASSIGNED, DELIVERED, DELIVERING, OFFLINE, ORDERS, PLACED
from kerbflow.operators.lookup import join_dimension
from kerbflow.plans import stream_events as plans
from kerbflow.sources.replay import Replay
from kerbflow.sources.tables import Tables
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.recent import RecentRows
from kerbflow.streaming.services import (
    MONITORING_SERVICES,
    ServiceInputs,
    ServiceManager,
)
from kerbflow.streaming.sessions import CourierSessions
from kerbflow.streaming.tracking import start_order_tracking
from kerbflow.streaming.upsert import StateTable, start_upserts
from kerbflow.streaming.versioned_table import VersionedTable
from tests.compare import assert_same_rows, count_rows_read
from tests.rows import (
    HOUR,
    MINUTE,
    at,
    order,
    orders,
    make_ping,
    make_duplicate,
    values,
)


def test_deduplication_state_survives_restart_and_eventually_expires(rerun):
    original = make_ping(order_id="first")
    duplicate = make_duplicate(original, 1, order_id="second")
    rerun(plans.stream_dedupe_pings, courier_pings=[duplicate, original])
    deduped_df = rerun(
        plans.stream_dedupe_pings,
        courier_pings=[make_duplicate(duplicate, 20 * MINUTE)],
    )
    assert values(deduped_df, "order_id") == ["first"]
    deduped_df = rerun(
        plans.stream_dedupe_pings, courier_pings=[make_duplicate(duplicate, HOUR)]
    )
    assert values(deduped_df, "order_id") == ["first", "second"]


def test_deduplication_retains_ping_arriving_hours_late(rerun):
    for row in (
        make_ping(time=0),
        make_ping(time=HOUR),
        make_ping(time=-9 * HOUR, delay=10 * HOUR),
    ):
        deduped_df = rerun(plans.stream_dedupe_pings, courier_pings=[row])
    assert deduped_df.count() == 3


def test_batch_reprocessed_after_crash_is_written_exactly_once(rerun, folder):
    rerun(plans.stream_dedupe_pings, courier_pings=[make_ping()])
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit in Path(folder.path, "progress", "pings", "commits").iterdir():
        commit.unlink()
    assert rerun(plans.stream_dedupe_pings).count() == 1


def test_redelivered_events_do_not_raise_duplicate_alerts(rerun):
    breach = order(
        DELIVERED,
        event_id="same id in both feeds",
        estimated_delivery_time=0,
        actual_delivery_time=10**6,
        prep_duration_seconds=-1,
    )
    offline_ping = make_ping(
        OFFLINE, event_id=breach["event_id"], order_id="ord_1", speed_kmh=250.0
    )
    rerun(plans.stream_sla_breaches, order_events=[breach])
    rerun(plans.stream_anomalies)
    anomalies_df = rerun(
        plans.stream_anomalies,
        order_events=[make_duplicate(breach, 9)],
        courier_pings=[offline_ping],
    )
    assert values(anomalies_df, "anomaly") == [
        "offline_mid_delivery",
        "prep_duration",
        "speed",
    ]
    assert rerun(plans.stream_sla_breaches).count() == 1


def test_enrichment_resumes_and_uses_dimensions_as_of_processing_time(rerun):
    rerun(plans.stream_enrich_orders, order_events=[order(time=0)])
    zone = {"zone_id": "harbour", "lat": 1.0, "lon": 2.0, "weight": 3.0}
    enriched_df = rerun(
        plans.stream_enrich_orders, order_events=[order(time=1)], zones=[zone]
    )
    assert values(enriched_df, "event_time", "zone_weight") == [
        (at(0), None),
        (at(1), 3),
    ]


def test_enriches_stream_from_dimension_too_large_to_broadcast(spark, awkward_dir, job):
    tables = Tables(spark, awkward_dir)
    vehicles_df = tables.couriers.select("courier_id", "vehicle")
    salted_join_df = join_dimension(
        tables.order_stream, vehicles_df, "courier_id", broadcast_limit_bytes=0
    )
    read_output = job.append(
        salted_join_df, "rows", settings={"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    job.catch_up()
    assert_same_rows(
        read_output(), tables.orders.join(vehicles_df, "courier_id", "left")
    )


def test_open_sessions_extend_and_merge_across_restarts(arriving, tables, job):
    def run_job(*rows):
        arriving.add(courier_pings=rows)
        sessions = CourierSessions(job, tables.ping_stream)
        job.catch_up()
        return sessions

    def collect_sessions(df):
        return values(df, "session_start", "session_end", "pings", "delivering_pings")

    first_ping = make_ping(DELIVERING, 0)
    assert collect_sessions(run_job(first_ping, make_ping(time=60)).all()) == [
        (at(0), at(0), 1, 1),
        (at(60), at(60), 1, 0),
    ]
    merged = run_job(make_ping(time=30, delay=90), make_duplicate(first_ping, 120))
    assert (collect_sessions(merged.open()), collect_sessions(merged.closed())) == (
        [(at(0), at(60), 3, 1)],
        [],
    )
    after_gap = run_job(make_ping(time=HOUR))
    assert collect_sessions(after_gap.closed()) == [(at(0), at(60), 3, 1)]
    assert collect_sessions(after_gap.open()) == [(at(HOUR), at(HOUR), 1, 0)]


def corrupt_files(folder: str, pattern: str) -> None:
    """Corrupt the matching files on purpose, so that any attempt to read them fails."""
    files = list(Path(folder).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"not Parquet")


def test_join_matches_rows_across_restarts(arriving, tables, job):
    def run_job(**rows_by_table):
        arriving.add(**rows_by_table)
        read_output = start_order_tracking(job, tables.order_stream, tables.ping_stream)
        job.catch_up()
        return values(read_output(), "ping_time")

    def make_assignments(time):
        return [order(ASSIGNED, time, courier_id="courier_1")]

    def make_order_pings(*times):
        return [make_ping(time=time, order_id="ord_1") for time in times]

    assert run_job(courier_pings=make_order_pings(-0.001, 0)) == []
    assert run_job(order_events=make_assignments(0)) == [at(0)]
    assert run_job(courier_pings=make_order_pings(2 * HOUR, 2 * HOUR + 0.001)) == [
        at(0),
        at(2 * HOUR),
    ]


def test_join_scans_backlog_three_times_and_staged_pings_once(spark, arriving, rerun):
    arriving.add(
        order_events=[order(ASSIGNED, courier_id="courier_1")],
        courier_pings=[make_ping(order_id="ord_1") for _ in range(1000)],
    )
    assert (
        count_rows_read(spark, lambda: rerun(plans.stream_order_ping_join)) // 1000 == 4
    )


def test_join_excludes_duplicates_and_rows_missing_join_keys_or_event_time(rerun):
    assignment = order(ASSIGNED, courier_id="courier_1")
    order_ping = make_ping(order_id="ord_1")
    placed = order(courier_id="courier_1")
    idle_ping = make_ping()
    missing_fields = [
        {name: blank} for name in ("order_id", "courier_id") for blank in (None, "")
    ]
    missing_fields.append({"event_time": None})

    def with_invalid_and_duplicate_rows(row):
        invalid_rows = [
            {**row, "event_id": f"gap_{n}", **override}
            for n, override in enumerate(missing_fields)
        ]
        return [row, row, make_duplicate(row, 5), *invalid_rows]

    events = [
        *with_invalid_and_duplicate_rows(assignment),
        placed,
        make_duplicate(placed, 1, event_type=ASSIGNED),
    ]
    pings = [
        *with_invalid_and_duplicate_rows(order_ping),
        idle_ping,
        make_duplicate(idle_ping, 1, order_id="ord_1"),
    ]
    expected = [(assignment["event_id"], order_ping["event_id"])]
    for _ in range(2):
        joined_df = rerun(
            plans.stream_order_ping_join, order_events=events, courier_pings=pings
        )
        assert values(joined_df, "assignment_event_id", "ping_event_id") == expected


def test_join_uses_per_feed_event_time_for_partitioning_and_lateness(rerun, folder):
    for _ in range(2):
        rerun(
            plans.stream_order_ping_join,
            order_events=[order(ASSIGNED, courier_id="courier_1")],
            courier_pings=[make_ping(time=HOUR, order_id="ord_1")],
        )
    assert not [name for name in folder.names() if name.endswith("_late")]
    for extract, time in [("assignments", 0), ("pings_with_order", HOUR)]:
        assert list((folder / extract).numbered("slot")) == [
            at(time).timestamp() // 300
        ]


def test_join_prunes_partitions_that_can_no_longer_match(
    arriving, tables, live_job, folder
):
    def ingest_events(time):
        assignment = order(ASSIGNED, time, courier_id="courier_1")
        arriving.add(
            order_events=[assignment],
            courier_pings=[make_ping(time=time, order_id="ord_1")],
        )
        live_job.catch_up()

    read_output = start_order_tracking(
        live_job, tables.order_stream, tables.ping_stream
    )
    ingest_events(0)
    ingest_events(9 * HOUR)
    corrupt_files(folder.path, f"*/slot={int(at(0).timestamp()) // 300}/*/*.parquet")
    ingest_events(9 * HOUR + 1)
    assert values(read_output(), "ping_time") == [
        at(0),
        at(9 * HOUR),
        *[at(9 * HOUR + 1)] * 2,
    ]


@pytest.mark.parametrize(
    ("lateness_min", "pairs", "set_aside"), [(20, 0, 1), (45, 3, 0)]
)
def test_assignment_beyond_allowed_lateness_is_routed_to_late_output(
    spark, rerun, folder, lateness_min, pairs, set_aside
):
    plan = partial(plans.stream_order_ping_join, lateness_min=lateness_min)
    newer_assignment = order(
        ASSIGNED, 30 * MINUTE, order_id="ord_2", courier_id="courier_2"
    )
    pings = [
        make_ping(time=minutes * MINUTE, order_id="ord_1") for minutes in (1, 2, 30)
    ]
    rerun(plan, order_events=[newer_assignment], courier_pings=pings)
    late_assignment = order(ASSIGNED, 0, delay=30 * MINUTE, courier_id="courier_1")
    assert rerun(plan, order_events=[late_assignment]).count() == pairs
    late_batches = (folder / "assignments_late").numbered("batch").values()
    assert (
        sum(spark.read.parquet(batch.path).count() for batch in late_batches)
        == set_aside
    )


def test_services_are_listed_stopped_and_resumed_by_name(arriving, tables, live_job):
    inputs = ServiceInputs(
        tables.order_stream, tables.ping_stream, tables.orders, tables
    )
    services = ServiceManager(live_job, inputs).start(*MONITORING_SERVICES)
    services.stop("enrichment")
    arriving.add(order_events=[order(prep_duration_seconds=-1)])
    live_job.catch_up()
    assert services.running() == ["density", "sla_alerts", "anomalies"]
    outputs = ["enriched_orders", "order_density", "sla_breaches", "anomalies"]
    assert [services.read(output).count() for output in outputs] == [0, 3, 0, 1]

    services.start("enrichment", "density")
    live_job.catch_up()
    assert services.running() == list(MONITORING_SERVICES)
    assert [services.read(output).count() for output in outputs] == [1, 3, 0, 1]


def test_recent_view_retains_latest_rows_across_restarts(
    spark, arriving, tables, live_job
):
    for times, expected_times in [((5, 1, 3), [5, 3]), ((4, 0), [5, 4])]:
        RecentRows(live_job, ORDERS, tables.order_stream, count=2)
        arriving.add(order_events=[order(time=time) for time in times])
        live_job.catch_up()
        actual = values(spark.table("test_recent_orders"), "position", "event_time")
        assert actual == [(1, at(expected_times[0])), (2, at(expected_times[1]))]


def test_out_of_order_event_after_restart_updates_first_event_time_but_not_state(
    arriving, tables, job
):
    for event in (order(DELIVERED, 0), order(PLACED, -30 * HOUR, delay=31 * HOUR)):
        arriving.add(order_events=[event])
        state = start_upserts(job, "orders", tables.order_stream, ORDER_STATE)
        job.catch_up()
    actual = values(state.read(), "current_state", "first_event_time", "is_closed")
    assert actual == [(DELIVERED, at(-30 * HOUR), True)]


@pytest.mark.parametrize(
    ("rule", "table"), [(ORDER_STATE, "order_events"), (COURIER_STATE, "courier_pings")]
)
def test_merge_is_idempotent_and_independent_of_batching(
    spark, awkward_dir, folder, rule, table
):
    events_df = Tables(spark, awkward_dir).read(table)
    first_df, second_df, third_df = events_df.randomSplit([1.0, 1.0, 1.0], seed=0)
    state = StateTable(folder, rule, events_df)
    for batch_df in (first_df, second_df, second_df, third_df, first_df):
        state.merge(batch_df)
    assert_same_rows(state.read(), rule.current(events_df))


def test_merge_reads_and_rewrites_only_partitions_with_matching_keys(folder):
    daily_orders = [
        order(time=day * 24 * HOUR, order_id=f"ord_{day}") for day in range(3)
    ]
    state = StateTable(folder, ORDER_STATE, orders())
    state.merge(orders(*daily_orders))
    *older_partitions, _ = (folder / "version=0").numbered("part").values()
    backups = {
        file: file.read_bytes()
        for partition in older_partitions
        for file in Path(partition.path).glob("part-*")
    }
    for partition in older_partitions:
        corrupt_files(partition.path, "part-*")
    state.merge(orders(order(DELIVERED, 48 * HOUR + 1, order_id="ord_2")))
    for file, content in backups.items():
        file.write_bytes(content)
    assert [
        len(version.names()) for version in folder.numbered("version").values()
    ] == [3, 1]
    assert values(state.read(), "is_closed") == [False, False, True]


def _corrupt_column_data(file: Path) -> None:
    """Zero out the first row group's column chunks, leaving the footer and Bloom filter intact."""
    content = bytearray(file.read_bytes())
    row_group = pq.read_metadata(file).row_group(0)
    for column in map(row_group.column, range(row_group.num_columns)):
        start = column.dictionary_page_offset
        size = column.total_compressed_size
        start = start or column.data_page_offset
        content[start : start + size] = bytes(size)
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize("new_keys", [1, 40])
def test_merging_new_keys_does_not_scan_rows_in_older_partitions(folder, new_keys):
    state = StateTable(folder, ORDER_STATE, orders())
    state.merge(orders(*(order(order_id=f"ord_{2 * n:03}") for n in range(200))))
    backups = {file: file.read_bytes() for file in Path(folder.path).rglob("part-*")}
    for file in backups:
        _corrupt_column_data(file)
    interleaved_orders = [
        order(time=48 * HOUR, order_id=f"ord_{161 + 2 * n}") for n in range(new_keys)
    ]
    state.merge(orders(*interleaved_orders))
    for file, content in backups.items():
        file.write_bytes(content)
    assert state.read().count() == 200 + new_keys


@pytest.mark.parametrize("probed_keys", [0, 100])
def test_merge_finds_existing_keys_by_bloom_filter_or_scan(
    folder, monkeypatch, probed_keys
):
    monkeypatch.setattr("kerbflow.streaming.upsert.PROBED_KEYS", probed_keys)
    placed = [order(order_id=f"ord_{n}") for n in range(200)]
    delivered = [
        order(DELIVERED, 48 * HOUR, order_id=f"ord_{n}") for n in range(195, 220)
    ]
    state = StateTable(folder, ORDER_STATE, orders())
    for batch in (placed, delivered):
        state.merge(orders(*batch))
    assert_same_rows(state.read(), ORDER_STATE.current(orders(*placed, *delivered)))


def test_versioned_table_deletes_only_its_own_superseded_versions(spark, folder):
    def make_version_df(version):
        return spark.range(version, version + 1).selectExpr("id", "0 AS part")

    schema = spark.range(0).schema
    VersionedTable(folder, schema).commit(make_version_df(0), 0)
    table = VersionedTable(folder, schema, grace_versions=1)
    for version in (1, 2, 3, 4):
        table.commit(make_version_df(version), version)
    assert list(folder.numbered("version")) == [0, 3, 4]
    assert values(VersionedTable(folder, schema).read(), "id") == [4]


def test_replay_delivers_every_row_once_in_ingestion_order(
    spark, awkward_dir, live_job
):
    orders_df = Tables(spark, awkward_dir).orders
    batches = []
    replay = Replay(
        orders_df.schema, "ingestion_time", live_job.folder / "replay", batches=4
    )
    replay.cut(orders_df, 0)
    live_job.for_each_batch(
        replay.stream,
        "seen",
        lambda batch_df, _batch_id: batches.append(values(batch_df, "ingestion_time")),
    )
    live_job.play(replay)
    assert len(batches) == 4
    assert sum(batches, []) == values(orders_df, "ingestion_time")


def test_new_query_replaces_active_query_with_same_name(
    spark, tables, folder, live_job
):
    live_job.append(tables.order_stream, "copy")
    with StreamJob("test", folder, live=True) as new_job:
        new_job.append(tables.order_stream, "copy")
        assert (live_job.running(), new_job.running()) == ([], ["test_copy"])
    assert spark.streams.active == []


def test_job_leaves_session_config_unchanged(spark, tables, job):
    original_conf = spark.conf.getAll
    CourierSessions(job, tables.ping_stream)
    job.catch_up()
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("wait", [StreamJob.catch_up, StreamJob.supervise])
def test_query_failure_stops_all_queries_in_job(tables, live_job, wait):
    def fail_batch(_batch_df, _batch_id):
        raise RuntimeError("disk full")

    live_job.append(tables.order_stream, "healthy")
    live_job.for_each_batch(tables.order_stream, "failing", fail_batch)
    with pytest.raises(StreamingQueryException, match="disk full"):
        wait(live_job)
    assert live_job.running() == []
