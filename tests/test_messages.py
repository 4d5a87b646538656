"""Tests for message encoding, decoding and ingestion. Corrupt messages are synthetic."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from kerbflow.feeds import (
    COURIERS,
    DELIVERED,
    DELIVERING,
    FEEDS,
    LIFECYCLE,
    ORDERS,
    PLACED,
)
from kerbflow.plans import messages as plans
from kerbflow.session import session_settings
from kerbflow.sources.kafka import (
    KafkaTopic,
    from_kafka_records,
    get_configured_topic,
    iter_producer_batches,
)
from kerbflow.sources.messages import capture_messages, decode_messages, encode_messages
from kerbflow.sources.storage import resolve_output_folder
from kerbflow.sources.tables import Tables
from tests import plain_avro
from tests.compare import assert_same_rows, get_physical_plan, count_rows_read
from tests.plain_avro import encode_varint
from tests.rows import (
    to_arrow_table,
    to_dataframe,
    order,
    orders,
    make_ping,
    read_rows,
    collect_records,
    values,
)

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)

INGEST_PLANS = {ORDERS: plans.ingest_order_feed, COURIERS: plans.ingest_courier_feed}
PUBLISH_PLANS = {
    ORDERS: plans.publish_order_messages,
    COURIERS: plans.publish_courier_messages,
}


def row_strategy(feed):
    epoch = datetime.fromtimestamp(0, UTC)
    type_strategies = {
        "string": st.text(max_size=70),
        "int": st.integers(-(2**31), 2**31 - 1),
        "bigint": st.integers(-(2**63), 2**63 - 1),
        "double": st.floats(allow_nan=False),
        "boolean": st.booleans(),
        "timestamp": st.integers(-(10**13), 10**13).map(
            lambda ms: epoch + timedelta(0, 0, 0, ms)
        ),
    }
    fields = {
        field.name: type_strategies[field.dataType.simpleString()]
        for field in feed.schema
    }
    fields |= {name: st.sampled_from(symbols) for name, symbols in feed.enums.items()}
    fields |= {c.name: st.none() | fields[c.name] for c in feed.schema if c.nullable}
    return st.fixed_dictionaries(fields)


def reference_decode_messages(data_dir, feed):
    payloads = (
        message["msg_value"] for message in read_rows(data_dir, feed.message_table)
    )
    return [row for payload in payloads if (row := plain_avro.decode(payload, feed))]


def test_varint_encoding_matches_avro_spec_examples():
    encoded = [encode_varint(number).hex() for number in (0, -1, 1, -2, 2, -64, 64)]
    assert encoded == ["00", "01", "02", "03", "04", "7f", "8001"]


def test_timestamps_are_floored_to_milliseconds():
    epoch = datetime.fromtimestamp(0, UTC)
    microsecond = timedelta(microseconds=1)
    timestamps = {
        "event_time": epoch - microsecond,
        "ingestion_time": epoch + 999 * microsecond,
    }
    decoded = decode_messages(
        encode_messages(orders(order(**timestamps)), ORDERS), ORDERS
    )
    assert values(decoded, *timestamps) == [(epoch - timedelta(milliseconds=1), epoch)]


def test_each_message_is_decoded_once(spark, typical_dir):
    events = decode_messages(
        Tables(spark, typical_dir).read(ORDERS.message_table), ORDERS
    )
    assert (
        get_physical_plan(events.filter("item_count > 1")).count(") ArrowEvalPython")
        == 1
    )


@parametrize_feeds
def test_ingestion_writes_exactly_the_decodable_messages(spark, data_dir, feed):
    expected = to_arrow_table(feed.table, reference_decode_messages(data_dir, feed))
    assert_same_rows(INGEST_PLANS[feed](spark, data_dir), expected)


@parametrize_feeds
def test_published_messages_match_reference_encoding_and_round_trip(
    spark, data_dir, feed, folder
):
    rows = [
        r
        for r in read_rows(data_dir, feed.table)
        if r.get("event_type", PLACED) in LIFECYCLE
    ]
    published = PUBLISH_PLANS[feed](spark, data_dir, out=folder.path)
    assert sorted(published.collect()) == sorted(
        (
            row["event_id"],
            row["zone_id"].encode().hex(),
            plain_avro.encode(row, feed).hex(),
        )
        for row in rows
    )
    assert_same_rows(
        INGEST_PLANS[feed](spark, folder.path), to_arrow_table(feed.table, rows)
    )
    topic_df = Tables(spark, folder.path).read(feed.message_table)
    enqueue_times = [time for _, time in values(topic_df, "msg_offset", "enqueued_at")]
    assert enqueue_times == sorted(enqueue_times)


def test_replay_assigns_partition_offsets_in_arrival_order(spark, data_dir, folder):
    # Disable coalescing so the sorts span multiple partitions, as they would for large feeds.
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        replayed = collect_records(
            plans.replay_topics_in_arrival_order(spark, data_dir, out=folder.path)
        )
    by_partition = defaultdict(list)
    by_zone = defaultdict(list)
    for message in sorted(replayed, key=lambda message: message["msg_offset"]):
        by_partition[message["feed"], message["msg_partition"]].append(message)
        by_zone[message["feed"], message["zone_id"]].append(message)
    for group in by_partition.values():
        assert [message["msg_offset"] for message in group] == list(range(len(group)))
        assert group == sorted(
            group, key=lambda m: (m["enqueued_at"], m["event_id"].encode())
        )
    for group in by_zone.values():
        assert [message["zone_position"] for message in group] == list(
            range(1, len(group) + 1)
        )
        assert len({message["msg_partition"] for message in group}) == 1

    actual = sorted(
        (m["feed"], m["event_id"], m["enqueued_at"], m["zone_id"]) for m in replayed
    )
    assert actual == sorted(
        (feed.name, row["event_id"], row["ingestion_time"], row["zone_id"])
        for feed in FEEDS
        for row in read_rows(data_dir, feed.table)
        if row.get("event_type", PLACED) in LIFECYCLE
    )


def test_replay_does_not_materialize_intermediate_copy_of_events(
    spark, arriving, folder
):
    arriving.add(courier_pings=[make_ping(time=second) for second in range(5000)])
    shared_dir = Path(
        resolve_output_folder(spark, None, "step").parent.path.removeprefix("file:")
    )
    existing_files = set(shared_dir.rglob("part-*.parquet"))
    replayed = plans.replay_topics_in_arrival_order(
        spark, arriving.path, out=folder.path
    )
    assert values(replayed, "zone_position") == list(range(1, 5001))
    new_files = set(shared_dir.rglob("part-*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 1000


def test_replay_scans_feed_three_times_and_topic_twice(spark, arriving):
    arriving.add(courier_pings=[make_ping(time=second) for second in range(1000)])
    replay = plans.replay_topics_in_arrival_order
    assert (
        count_rows_read(spark, lambda: collect_records(replay(spark, arriving.path)))
        // 1000
        == 5
    )


def test_zone_positions_include_duplicates_and_skip_incomplete_or_undecodable_rows(
    spark, arriving, monkeypatch
):
    monkeypatch.setattr(plans, "SLICE_ROWS", 2)
    valid_pings = [make_ping(time=second) for second in (0, 2, 3)]
    incomplete = [
        make_ping(**{name: None}) for name in ("zone_id", "event_id", "ingestion_time")
    ]
    arriving.add(courier_pings=valid_pings + valid_pings[1:] + incomplete)
    # Synthetic row with invalid UTF-8. It is published but cannot be decoded.
    corrupt = to_arrow_table(COURIERS.table, [make_ping(time=1)]).drop_columns(
        "network_type"
    )
    corrupt = corrupt.append_column(
        "network_type", pa.array([b"\xff"]).view(pa.string())
    )
    pq.write_table(
        corrupt, Path(arriving.path, f"{COURIERS.table}.parquet", "broken.parquet")
    )
    replayed = plans.replay_topics_in_arrival_order(spark, arriving.path)
    assert values(replayed, "zone_position", "msg_offset") == list(
        enumerate([0, 2, 3, 4, 5], 1)
    )


def test_gapless_offset_assignment_shuffles_and_encodes_events_once(spark, awkward_dir):
    # Disable auto-broadcast, since Spark would not broadcast a large feed.
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        messages = capture_messages(
            Tables(spark, awkward_dir).pings, COURIERS, gapless=True
        )
        plan = get_physical_plan(messages)
    assert plan.count(") Exchange") == 1 and plan.count(") ArrowEvalPython") == 1
    assert f"{COURIERS.table}.parquet" in plan


def test_replayed_topic_files_preserve_order_within_partitions(spark, arriving, folder):
    ping_rows = [make_ping(time=i % 7, zone_id=f"zone_{i % 11}") for i in range(1000)]
    arriving.add(courier_pings=ping_rows + ping_rows[:100])
    plans.replay_topics_in_arrival_order(spark, arriving.path, out=folder.path)
    files = Path(folder.path, f"{COURIERS.message_table}.parquet").glob("*.parquet")
    files_by_mtime = sorted(files, key=lambda file: file.stat().st_mtime_ns)
    messages = [
        message
        for file in files_by_mtime
        for message in pq.read_table(file).to_pylist()
    ]
    enqueue_times = [message["enqueued_at"] for message in messages]
    assert len(enqueue_times) == 1100 and enqueue_times == sorted(enqueue_times)
    for partition in range(4):
        offsets = [m["msg_offset"] for m in messages if m["msg_partition"] == partition]
        assert offsets == list(range(len(offsets)))


def test_producer_batches_preserve_order_within_partitions(spark, awkward_dir, folder):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plans.publish_order_messages(spark, awkward_dir, out=folder.path)
    topic_df = Tables(spark, folder.path).read(ORDERS.message_table)
    records = [
        record
        for batch in iter_producer_batches(topic_df)
        for record in batch.collect()
    ]
    expected = [
        value
        for *_, value in values(topic_df, "msg_partition", "msg_offset", "msg_value")
    ]
    assert [
        record.value for record in sorted(records, key=lambda r: r.partition)
    ] == expected


def test_quarantine_stores_undecodable_messages_with_raw_payloads(
    spark, data_dir, folder
):
    reasons = {None: "null_value", b"": "empty_value"}
    expected = [
        {
            "feed": feed.name,
            **message,
            "reason": reasons.get(message["msg_value"], "undecodable"),
        }
        for feed in FEEDS
        for message in read_rows(data_dir, feed.message_table)
        if not plain_avro.decode(message["msg_value"], feed)
    ]
    result = plans.quarantine_bad_messages(spark, data_dir, out=folder.path)
    quarantine_df = spark.read.parquet((folder / "quarantine").path)
    assert_same_rows(result, quarantine_df.select(*result.columns))
    assert quarantine_df.filter("NOT value_bytes <=> length(msg_value)").isEmpty()
    actual = collect_records(quarantine_df.drop("value_bytes"))
    assert len(actual) == len(expected) and all(row in actual for row in expected)


@pytest.mark.parametrize(
    "run", [plans.ingest_both_feeds_with_restart, plans.subscribe_live_topics]
)
def test_both_feeds_are_ingested_exactly_once_across_restarts(
    spark, data_dir, folder, run
):
    by_zone = defaultdict(list)
    for feed in FEEDS:
        for row in reference_decode_messages(data_dir, feed):
            by_zone[feed.name, row["zone_id"]].append(row)
    expected = sorted(
        (
            *key,
            len(rows),
            len({row["event_id"] for row in rows}),
            sum(
                DELIVERED in row.values() or DELIVERING in row.values() for row in rows
            ),
            max(row["event_time"] for row in rows),
        )
        for key, rows in by_zone.items()
    )
    for _ in range(2):
        totals = run(spark, data_dir, out=folder.path).drop("source")
        assert values(totals, *totals.columns) == expected


def test_incremental_ingestion_appends_to_readable_landing_table(
    spark, arriving, folder
):
    first, second = order(time=0), order(time=86_400)
    for offset, row in enumerate([first, second]):
        payload = plain_avro.encode(row, ORDERS)
        arriving.add(order_messages=plain_avro.as_messages([payload], offset))
        plans.ingest_order_feed(spark, arriving.path, out=folder.path)
    ingested = Tables(spark, folder.path).orders
    assert values(ingested, "event_id", "event_date") == [
        (row["event_id"], row["event_time"].date()) for row in (first, second)
    ]


# Dummy broker address and credentials, for tests only.
BROKER_SETTINGS = {
    "servers": "broker.invalid:9093",
    "topic": "orders",
    "username": "me",
    "password": 'a"b\\c',
}


def test_subscription_uses_sasl_ssl_and_starts_at_latest_offsets():
    topic = KafkaTopic(*BROKER_SETTINGS.values(), max_records_per_batch=500)
    options = topic.subscription_options()
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="me" password="a\"b\\c";'
    )
    actual = [
        options[name]
        for name in ("subscribe", "startingOffsets", "maxOffsetsPerTrigger")
    ]
    assert actual == ["orders", "latest", "500"]
    assert "password" not in repr(topic)


def test_topic_settings_are_per_feed(spark):
    settings = {
        f"spark.kerbflow.orders.{key}": value for key, value in BROKER_SETTINGS.items()
    }
    with session_settings(spark, settings):
        assert get_configured_topic(spark, ORDERS) == KafkaTopic(
            *BROKER_SETTINGS.values()
        )
        assert get_configured_topic(spark, COURIERS) is None
        with pytest.raises(ValueError, match="needs out"):
            plans.subscribe_live_topics(spark, "unused")
    with session_settings(spark, {"spark.kerbflow.orders.topic": "orders"}):
        with pytest.raises(ValueError, match="orders.password"):
            get_configured_topic(spark, ORDERS)


def test_kafka_records_are_mapped_to_message_table_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    messages = from_kafka_records(spark.createDataFrame([], kafka_schema))
    assert messages.dtypes == to_dataframe(ORDERS.message_table, []).dtypes
