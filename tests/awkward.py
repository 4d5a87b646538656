"""A small edge-case dataset of boundary values and records that are atypical of the real feeds.

All data is synthetic, including the deliberately corrupted messages and files. Timestamps are
coarse so that ties are common, the data is skewed so that one order and one courier account for a
third of the rows, and duplicates of an event differ in their optional fields.
"""

import io
import json
import random
from datetime import datetime

import pyarrow.parquet as pq

from kerbflow import feeds
from kerbflow.feeds import COURIERS, ORDERS, Feed
from tests import plain_avro
from tests.rows import (
    HOUR,
    DataFolder,
    to_arrow_table,
    at,
    to_epoch_millis,
    order,
    make_ping,
    make_duplicate,
    make_revision,
)

ZONES = ["harbour"] * 3 + [
    "Harbour",
    "old town ",
    "ünïcode🛵",
    "ünïcode￮",
    "",
    "nowhere",
]
COURIER_IDS = ["courier_1", "courier_1", "courier_2", "courier_3", "unlisted", ""]

# Around the start of the look-back, the end of the training period, noon and the reporting time.
PERIOD_OFFSETS = [-16.5 * HOUR - 1800, -12 * HOUR - 1800, 0, 7.5 * HOUR - 1800]
DELAYS = [0, 0, 0, 1, -30, 60, 60.001, 300, 300.001, 900, 900.001, 3 * HOUR]
DURATIONS = [None, -1, 0, 1, 303, 600, 900, 1350, 3599, 3600, 7200, 7201]


def _random_order_event(rng: random.Random) -> dict:
    order_number = 0 if rng.random() < 1 / 3 else rng.randrange(1, 120)
    period_offset = (
        rng.choice(PERIOD_OFFSETS)
        if order_number == 0
        else PERIOD_OFFSETS[order_number % len(PERIOD_OFFSETS)]
    )
    offset_s = (
        period_offset + 150 * rng.randrange(28) + rng.choice([0, 0, 0, 0.001, -0.001])
    )
    estimate_ms = to_epoch_millis(at(offset_s)) - rng.choice(
        [-5000, 0, 1, 600_000, 600_001]
    )
    return order(
        rng.choice([*feeds.LIFECYCLE, feeds.DELIVERED, feeds.PLACED, "ORDER_REFUNDED"]),
        offset_s,
        rng.choice(DELAYS),
        event_id=f"evt_{rng.getrandbits(48):x}",
        order_id=f"ord_{order_number}",
        restaurant_id=rng.choice(["rest_1", "rest_1", "rest_2", "REST_1", "unlisted"]),
        courier_id=rng.choice([*COURIER_IDS, None]),
        zone_id=rng.choice([*ZONES, "orders only"]),
        order_value_cents=rng.choice([0, 0, 1, 201, 1005, 4200, -300, 2**31 - 1]),
        delivery_fee_cents=rng.choice([0, 199, 250]),
        payment_method=rng.choice([*feeds.PAYMENT_METHODS, "cash", "CASH "]),
        platform=rng.choice([*feeds.PLATFORMS, "ios", ""]),
        is_duplicate=rng.random() < 0.1,
        estimated_delivery_time=rng.choice([None, estimate_ms, estimate_ms]),
        actual_delivery_time=rng.choice(
            [None, to_epoch_millis(at(offset_s)), to_epoch_millis(at(offset_s))]
        ),
        prep_duration_seconds=rng.choice(DURATIONS),
        delivery_duration_seconds=rng.choice(DURATIONS),
        customer_rating=rng.choice([None, 0, 1, 4, 5, 6]),
        cancellation_reason=rng.choice(
            [
                None,
                "",
                "CUSTOMER_REQUEST",
                "CUSTOMER_CANCELLED",
                "RESTAURANT_CLOSED",
                "TIMEOUT ",
            ]
            + ["TIMEOUT", "café", "café", 'gate "B"\n\\ locked 🛵 ' * 200]
        ),
    )


def _random_ping(rng: random.Random) -> dict:
    nearby = (
        44.25 + rng.randrange(-4, 4) ** 3 / 512,
        -28.625 + rng.randrange(-2, 3) ** 2 / 512,
    )
    position = rng.choice(
        [nearby] * 8 + [(44.25, -28.625), (44.249, -28.626), (0.0, 0.0)]
    )
    return make_ping(
        rng.choice([*feeds.STATUSES, feeds.DELIVERING, feeds.ON_PICKUP, "ON_BREAK"]),
        rng.choice(PERIOD_OFFSETS)
        + 15 * rng.randrange(280)
        + rng.choice([0, 0, 0, 0.001]),
        rng.choice(DELAYS),
        event_id=f"loc_{rng.getrandbits(48):x}",
        courier_id=rng.choice(COURIER_IDS),
        order_id=rng.choice([None, "", " ", "ord_0", f"ord_{rng.randrange(120)}"]),
        zone_id=rng.choice([*ZONES, "pings only"]),
        latitude=position[0] if rng.random() < 0.99 else 0.0,
        longitude=position[1],
        speed_kmh=rng.choice(
            [-1.0, 0.0, 0.005, 12.35, 120.0, 120.1, 150.0, 150.1, 200.0, 200.1]
        ),
        heading_degrees=rng.choice([-1.0, 0.0, 360.0, 360.5]),
        vehicle_type=rng.choice([*feeds.VEHICLES, "car"]),
        battery_pct=rng.choice([0, 4, 5, 14, 15, 100, 101]),
        network_type=rng.choice(["5G", "4G", "3G", "NO_SIGNAL", "FIVE_G", "wifi"]),
        is_duplicate=rng.random() < 0.1,
    )


def _with_duplicates(
    rows: list[dict], optional_columns: list[str], rng: random.Random
) -> list[dict]:
    exact_duplicates = rng.sample(rows, len(rows) // 20)
    delayed_duplicates = [
        make_duplicate(
            row, rng.choice([1, 600, 2 * HOUR]), is_duplicate=rng.random() < 0.5
        )
        | dict.fromkeys(rng.sample(optional_columns, 1))
        for row in rng.sample(rows, len(rows) // 10)
    ]
    duplicate_burst = [
        make_duplicate(rows[0], 3 * HOUR + seconds) for seconds in range(40)
    ]
    all_rows = rows + exact_duplicates + delayed_duplicates + duplicate_burst
    rng.shuffle(all_rows)
    return all_rows


def _make_messages(rows: list[dict], feed: Feed) -> list[dict]:
    rows = [
        row for row in rows if row.get("event_type", feeds.PLACED) in feeds.LIFECYCLE
    ]
    valid = [plain_avro.encode(row, feed) for row in rows[:300]]
    malformed = [
        None,
        b"",
        b'{"event_id": "not avro"}',
        valid[0][:-1],
        valid[1][:5],
        plain_avro.encode(rows[0], feed, zone_id=plain_avro.encode_varint(-2)),
        plain_avro.encode(rows[0], feed, zone_id=b"\x04\xc3\x28"),
    ]
    return plain_avro.as_messages(
        [*valid[:150], *malformed, valid[2] + b"\xff extra", *valid[150:]]
    )


def _make_json_exports(rows: list[dict], feed: Feed) -> list[dict]:
    events = [
        {
            key: to_epoch_millis(value) if isinstance(value, datetime) else value
            for key, value in row.items()
        }
        for row in rows[:60]
    ]
    legacy_names = {"ingestion_time": "processing_time"}
    legacy_events = [
        {
            legacy_names.get(k, k): v
            for k, v in event.items()
            if v is not None and v is not False
        }
        | {
            "event_id": f"old_{event['event_id']}",
            "schema_version": "1.0.0",
            "extra": {"a": [1]},
        }
        for event in events[20:40]
    ]
    invalid_events = [
        events[40] | {"zone_id": None},
        None,
        7,
        {},
        events[41] | {"event_time": "noon"},
    ]
    bodies = [
        json.dumps(events[:20]),
        json.dumps(events[:20], indent=2, ensure_ascii=False),
        json.dumps(legacy_events),
        json.dumps(
            [event | {"zone_id": "from the later file"} for event in legacy_events]
        ),
        json.dumps([*invalid_events, *events[42:50]]),
        json.dumps(events[50:])[:-1],
        json.dumps(events[50:]) + " trailing",
        json.dumps(events[50:]) * 2,
        json.dumps(events[50]),
        "[]",
        "",
    ]
    return [
        {
            "file_path": f"exports/{feed.name}/{index:02}.json",
            "modified_at": at(0),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def to_parquet_bytes(table) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


def _make_blobs(rows: list[dict]) -> list[dict]:
    table = to_arrow_table(ORDERS.table, rows[:6])
    valid_bytes = to_parquet_bytes(table)
    contents = {
        "plain.parquet": valid_bytes,
        "same again.parquet": valid_bytes,
        "reversed.parquet": to_parquet_bytes(table.select(ORDERS.columns[::-1])),
        "sparse.parquet": to_parquet_bytes(
            table.drop_columns(["is_duplicate", "customer_rating"])
        ),
        "older.parquet": to_parquet_bytes(
            table.rename_columns({"ingestion_time": "processing_time"})
        ),
        "no rows.parquet": to_parquet_bytes(table[:0]),
        "empty.parquet": b"",
        "cut off.parquet": valid_bytes[:-9],
        "scrambled.parquet": valid_bytes[:4] + b"\xff" * 400 + valid_bytes[404:],
        "shouting.PARQUET": valid_bytes,
        "stray.parquet.tmp": valid_bytes,
    }
    return [
        {
            "file_path": f"landing/{name}",
            "modified_at": at(index // 3),
            "content": content,
        }
        for index, (name, content) in enumerate(contents.items())
    ]


def _make_revisions(rng: random.Random) -> list[dict]:
    rows = [
        make_revision(
            revision_id,
            300 * rng.randrange(4),
            60 * rng.randrange(19),
            output=rng.choice(["revenue", "demand", "fleet", "Revenue"]),
            zone_id=rng.choice(ZONES),
            segment=rng.choice([None, "", "IOS", "ios"]),
        )
        for revision_id in range(900)
    ]
    return rows + rows[::50]


def populate_edge_cases(folder: DataFolder, seed: int = 0) -> None:
    rng = random.Random(seed)
    optional_columns = [
        name for name in ORDERS.columns if name not in ORDERS.required_columns
    ]
    events = _with_duplicates(
        [_random_order_event(rng) for _ in range(1200)], optional_columns, rng
    )
    pings = _with_duplicates(
        [_random_ping(rng) for _ in range(2400)], ["order_id"], rng
    )
    folder.add(order_events=events[::2], courier_pings=pings[::2])
    folder.add(
        order_events=events[1::2],
        courier_pings=pings[1::2],
        order_messages=_make_messages(events, ORDERS),
        courier_messages=_make_messages(pings, COURIERS),
        json_exports=_make_json_exports(events, ORDERS)
        + _make_json_exports(pings, COURIERS),
        order_blobs=_make_blobs(events),
        window_revisions=_make_revisions(rng),
        zones=[
            {"zone_id": "harbour", "lat": 44.2513, "lon": -28.6207, "weight": 2.0},
            {"zone_id": "Harbour", "lat": 44.2513, "lon": -28.6207, "weight": 1.0},
            {"zone_id": "old town ", "lat": 44.2011, "lon": -28.6301, "weight": 1.0},
            {"zone_id": "ünïcode🛵", "lat": 44.3107, "lon": -28.5903, "weight": 0.5},
            {"zone_id": "no traffic", "lat": -60.0, "lon": 170.0, "weight": 0.0},
        ],
        restaurants=[
            {
                "restaurant_id": "rest_1",
                "zone_id": "harbour",
                "lat": 44.25,
                "lon": -28.62,
            },
            {"restaurant_id": "rest_2", "zone_id": "nowhere"},
        ],
        couriers=[
            {"courier_id": "courier_1", "zone_id": "harbour", "vehicle": "CAR"},
            {"courier_id": "courier_2", "zone_id": "harbour"},
            {"courier_id": "", "zone_id": "", "vehicle": ""},
        ],
    )
