"""Builders for hand-written rows and for data folders made of them."""

import itertools
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow import feeds
from kerbflow.sources.tables import SCHEMAS

NOON = datetime(2025, 3, 8, 12, tzinfo=UTC)
MINUTE = 60
HOUR = 3600

_id_counter = itertools.count()


def at(seconds: float) -> datetime:
    """The instant ``seconds`` after noon."""
    return NOON + timedelta(seconds=seconds)


def to_epoch_millis(moment: datetime) -> int:
    return (moment - datetime.fromtimestamp(0, UTC)) // timedelta(milliseconds=1)


def order(
    event_type: str = feeds.PLACED, time: float = 0, delay: float = 0, **fields
) -> dict:
    """An order event ``time`` seconds after noon that arrives ``delay`` seconds later."""
    return {
        **dict.fromkeys(feeds.ORDERS.columns),
        "event_id": f"evt_{next(_id_counter):06}",
        "order_id": "ord_1",
        "restaurant_id": "rest_1",
        "zone_id": "harbour",
        "event_type": event_type,
        "event_time": at(time),
        "ingestion_time": at(time + delay),
        "order_value_cents": 1000,
        "delivery_fee_cents": 200,
        "item_count": 1,
        "payment_method": "CASH",
        "platform": "IOS",
        "is_duplicate": False,
        **fields,
    }


def make_ping(
    status: str = feeds.IDLE, time: float = 0, delay: float = 0, **fields
) -> dict:
    """A ping ``time`` seconds after noon that arrives ``delay`` seconds later."""
    return {
        "event_id": f"loc_{next(_id_counter):06}",
        "courier_id": "courier_1",
        "order_id": None,
        "zone_id": "harbour",
        "event_time": at(time),
        "ingestion_time": at(time + delay),
        "latitude": 44.3,
        "longitude": -28.6,
        "speed_kmh": 10.0,
        "heading_degrees": 90.0,
        "courier_status": status,
        "vehicle_type": "BICYCLE",
        "battery_pct": 80,
        "network_type": "4G",
        "is_duplicate": False,
        **fields,
    }


def make_revision(number: int, start: float, newest: float, **fields) -> dict:
    """A revision of the five minutes from ``start``, written when events had reached ``newest``."""
    return {
        "revision_id": number,
        "output": "revenue",
        "window_start": at(start),
        "window_end": at(start + 5 * MINUTE),
        "zone_id": "harbour",
        "segment": None,
        "newest_event_time": at(newest),
        "counted_rows": 1,
        "measures": "{}",
        **fields,
    }


def make_duplicate(row: dict, after: float, **fields) -> dict:
    """A copy of ``row`` that arrives ``after`` seconds later."""
    return {
        **row,
        "ingestion_time": row["ingestion_time"] + timedelta(seconds=after),
        **fields,
    }


def to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    schema = SCHEMAS[table]
    declared = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return pa.Table.from_pylist(list(rows), to_arrow_schema(declared))


def to_dataframe(table: str, rows: Iterable[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(to_arrow_table(table, rows))


def orders(*rows: dict) -> DataFrame:
    return to_dataframe(feeds.ORDERS.table, rows)


def pings(*rows: dict) -> DataFrame:
    return to_dataframe(feeds.COURIERS.table, rows)


def collect_records(rows: DataFrame) -> list[dict]:
    """The rows as dictionaries whose times carry their zone."""
    return rows.toArrow().to_pylist()


def values(rows: DataFrame, *columns: str) -> list:
    """The sorted values of one column, or the sorted tuples of several."""
    found = [
        tuple(row.values())
        for row in collect_records(rows.select(*columns).orderBy(*columns))
    ]
    return [value for (value,) in found] if len(columns) == 1 else found


class DataFolder:
    """A data folder whose tables start out empty and grow by one file at a time."""

    def __init__(self, path: Path):
        self.path = str(path)
        self.add(**dict.fromkeys(SCHEMAS, ()))

    def add(self, **tables: Iterable[dict]) -> None:
        for table, rows in tables.items():
            folder = Path(self.path, f"{table}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            # Written under a hidden name first, so that a running stream never sees half a file.
            pq.write_table(to_arrow_table(table, rows), folder / "_arriving")
            (folder / "_arriving").rename(folder / f"{next(_id_counter):08}.parquet")


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
