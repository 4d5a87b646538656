"""Tests for rerunning jobs against the same output folder after new input is appended."""

import json
from datetime import datetime

import pytest

from kerbflow.feeds import DELIVERED, ORDERS, PLACED
from kerbflow.plans import messages, models, reports, stream_events, stream_windows
from tests import plain_avro
from tests.rows import (
    HOUR,
    MINUTE,
    NOON,
    to_epoch_millis,
    order,
    make_ping,
    make_duplicate,
    values,
)


def as_message(row: dict, offset: int) -> list[dict]:
    return plain_avro.as_messages([plain_avro.encode(row, ORDERS)], offset)


def make_json_export(name: str, body: str) -> list[dict]:
    return [{"file_path": f"exports/{name}.json", "modified_at": NOON, "body": body}]


def as_json(row: dict) -> str:
    return json.dumps(
        {
            k: to_epoch_millis(v) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
    )


def test_order_state_upserts_new_events(rerun):
    rerun(stream_events.upsert_order_state, order_events=[order()])
    for new_events in ([order(DELIVERED, 60), order(order_id="ord_2")], []):
        state_df = rerun(stream_events.upsert_order_state, order_events=new_events)
        actual = values(state_df, "order_id", "current_state")
        assert actual == [("ord_1", DELIVERED), ("ord_2", PLACED)]


def test_courier_state_inserts_new_courier(rerun):
    rerun(stream_events.upsert_courier_state, courier_pings=[make_ping()])
    for new_pings in ([make_ping(courier_id="courier_2")], []):
        state_df = rerun(stream_events.upsert_courier_state, courier_pings=new_pings)
        assert values(state_df, "courier_id") == ["courier_1", "courier_2"]


def test_message_added_between_runs_is_ingested_exactly_once(rerun):
    rerun(
        messages.ingest_both_feeds_with_restart, order_messages=as_message(order(), 0)
    )
    for new_messages in (as_message(order(), 1), []):
        totals_df = rerun(
            messages.ingest_both_feeds_with_restart, order_messages=new_messages
        )
        assert values(totals_df, "landed_rows") == [2]


def test_change_feed_resumes_with_new_events(rerun):
    rerun(stream_windows.live_window_change_feed, order_events=[order()])
    for new_events in ([order(time=1)], []):
        changes_df = rerun(
            stream_windows.live_window_change_feed, order_events=new_events
        )
        demand = values(changes_df.filter("output = 'demand'"), "measures")
        assert [json.loads(measures)["orders_waiting"] for measures in demand] == [1, 2]


def test_replay_closes_windows_when_new_events_arrive(rerun):
    rerun(stream_windows.replay_revenue_with_late_cutoff, order_events=[order()])
    for new_events in ([order(time=1), order(time=HOUR)], []):
        closed_df = rerun(
            stream_windows.replay_revenue_with_late_cutoff, order_events=new_events
        )
        assert values(closed_df, "window_start", "order_count") == [(NOON, 2)]


@pytest.mark.parametrize(
    "plan",
    [
        stream_events.stream_sla_breaches,
        stream_events.stream_anomalies,
        stream_windows.stream_placed_revenue_windows,
    ],
)
def test_late_duplicates_do_not_change_output(rerun, plan):
    delivery_times = {"estimated_delivery_time": 0, "actual_delivery_time": 10**6}
    events = [order(), order(DELIVERED, prep_duration_seconds=-1, **delivery_times)]
    (expected,) = rerun(plan, order_events=events).collect()
    for delay in (30 * MINUTE, 6 * HOUR):
        assert rerun(
            plan, order_events=[make_duplicate(row, delay) for row in events]
        ).collect() == [expected]


def test_quarantine_appends_new_invalid_messages(rerun):
    for offset, payloads in enumerate([[None], [b""], []]):
        new_messages = plain_avro.as_messages(payloads, offset)
        quarantined_df = rerun(
            messages.quarantine_bad_messages, courier_messages=new_messages
        )
    assert values(quarantined_df, "reason") == ["empty_value", "null_value"]


@pytest.mark.parametrize(
    ("plan", "output"),
    [
        (reports.top_landed_windows, "windows"),
    ],
)
def test_appended_input_creates_new_snapshot_version(
    spark, rerun, arriving, folder, plan, output
):
    count_before = rerun(plan, order_events=[order()]).count()
    count_after = rerun(plan, order_events=[order(zone_id="hills")]).count()
    assert (
        count_after
        == 2 * count_before
        == plan(spark, arriving.path, out=folder.path).count()
    )
    assert sorted(name for name in folder.names() if output in name) == [
        output,
        f"{output}_v2",
    ]


def test_model_writes_new_scores_version_when_input_changes(rerun, folder):
    for _ in range(2):
        rerun(models.offline_risk_model, courier_pings=[make_ping()])
    assert sorted(folder.names()) == ["scores", "scores_v2"]


def test_publish_rejects_existing_topic_from_different_input(
    spark, rerun, arriving, folder
):
    rerun(messages.publish_courier_messages, courier_pings=[make_ping()])
    assert (
        messages.publish_courier_messages(spark, arriving.path, out=folder.path).count()
        == 1
    )
    with pytest.raises(FileExistsError, match="from other input"):
        rerun(messages.publish_courier_messages, courier_pings=[make_ping()])
