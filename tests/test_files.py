"""Tests for file exports, imports and landing directories. The corrupt files are synthetic."""

import io
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbflow.feeds import COURIERS, DELIVERED, LIFECYCLE, ORDERS
from kerbflow.sources import avro_files, json_files
from kerbflow.sources.conform import conform_to_schema
from kerbflow.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.plain_avro import read_container_header
from tests.rows import (
    NOON,
    at,
    to_epoch_millis,
    order,
    orders,
    make_ping,
    pings,
    read_rows,
    collect_records,
    values,
)


def read_blob_events(blobs):
    for blob in blobs:
        try:
            rows = pq.read_table(io.BytesIO(blob["content"])).to_pylist()
        except (pa.ArrowInvalid, OSError):
            continue
        for row in rows:
            row.setdefault("ingestion_time", row.get("processing_time"))
            yield {"file_path": blob["file_path"], **row}


def read_parquet_blobs(data_dir):
    return [
        b
        for b in read_rows(data_dir, "order_blobs")
        if b["file_path"].endswith(".parquet")
    ]


def test_json_import_reports_same_rejection_counts_on_rerun(spark, awkward_dir, folder):
    files_df = (
        Tables(spark, awkward_dir)
        .read("json_exports")
        .filter("file_path LIKE '%/orders/%'")
    )
    expected = json_files.ImportReport(
        files=11, rejected_files=5, imported_events=88, rejected_events=5
    )
    for _ in range(2):
        events_df, report = json_files.import_files(files_df, ORDERS, folder)
        assert (events_df.count(), report) == (88, expected)


def test_export_sample_writes_single_sorted_json_array_with_all_columns(folder):
    rows = [
        order(time=seconds, cancellation_reason='a "b"\n🛵') for seconds in (2, 0, 1)
    ]
    json_files.export_sample(orders(*rows).repartition(3), ORDERS, folder, size=2)
    (file_name,) = folder.names()
    assert file_name.endswith(".json")
    assert json.loads(Path(folder.path, file_name).read_text(encoding="utf-8")) == [
        row
        | {
            column: to_epoch_millis(row[column])
            for column in ("event_time", "ingestion_time")
        }
        for row in rows[1:]
    ]


def read_avro_field_types(folder):
    header = read_container_header(Path(folder.path, folder.names()[0]).read_bytes())
    assert header.get("avro.codec", "null") == "null"
    return {
        field["name"]: field["type"]
        for field in json.loads(header["avro.schema"])["fields"]
    }


def test_order_avro_export_embeds_published_schema_and_round_trips(folder):
    row = order(
        DELIVERED,
        actual_delivery_time=to_epoch_millis(NOON),
        cancellation_reason="TIMEOUT",
    )
    avro_files.export_avro(orders(row), avro_files.ORDER_FILES, folder)
    field_types = read_avro_field_types(folder)
    assert field_types["event_id"] == "string"
    assert field_types["event_type"]["symbols"] == list(LIFECYCLE)
    assert field_types["processing_time"] == {
        "type": "long",
        "logicalType": "timestamp-millis",
    }
    assert field_types["actual_delivery_time"] == [
        "null",
        field_types["processing_time"],
    ]
    assert field_types["cancellation_reason"][1]["type"] == "enum"
    assert collect_records(conform_to_schema(avro_files.read_avro(folder), ORDERS)) == [
        row
    ]


def test_courier_avro_export_embeds_published_schema_and_round_trips(folder):
    row = make_ping(network_type="5G", order_id="")
    avro_files.export_avro(pings(row), avro_files.COURIER_FILES, folder)
    field_types = read_avro_field_types(folder)
    assert next(iter(field_types)) == "schema_version"
    assert field_types["network_type"]["symbols"] == [
        "FIVE_G",
        "FOUR_G",
        "THREE_G",
        "NO_SIGNAL",
    ]
    assert collect_records(
        conform_to_schema(avro_files.read_avro(folder), COURIERS)
    ) == [row]


def test_avro_import_handles_mixed_schemas(folder):
    published_order = order(DELIVERED, actual_delivery_time=to_epoch_millis(NOON) + 1)
    wire_format_order = order(
        DELIVERED, actual_delivery_time=to_epoch_millis(NOON) + 2, customer_rating=4
    )
    ping = make_ping(network_type="5G")
    source = folder / "files"
    avro_files.export_avro(
        orders(published_order), avro_files.ORDER_FILES, source / "published"
    )
    avro_files.export_avro(pings(ping), avro_files.COURIER_FILES, source / "pings")
    wire_format_df = orders(wire_format_order).drop("is_duplicate")
    wire_format_df.write.format(avro_files.AVRO_FORMAT).save((source / "wire").path)
    Path(source.path, "sample.json").write_text("[]")

    events_df, rejected_df = avro_files.import_avro(source, ORDERS, folder / "orders")
    assert_same_rows(
        events_df.drop("event_date"), orders(published_order, wire_format_order)
    )
    ((event_id, file_path),) = values(rejected_df, "event_id", "file_path")
    assert event_id == ping["event_id"] and "/files/pings/" in file_path

    events_df, rejected_df = avro_files.import_avro(
        source, COURIERS, folder / "couriers"
    )
    assert (
        collect_records(events_df.drop("event_date")) == [ping]
        and rejected_df.count() == 2
    )


@pytest.mark.parametrize("lost_bytes", [5, 40])
def test_avro_import_fails_on_truncated_file(folder, lost_bytes):
    avro_files.export_avro(
        orders(order()).coalesce(1), avro_files.ORDER_FILES, folder / "files"
    )
    (valid_file,) = Path(folder.path, "files").glob("*.avro")
    valid_file.with_name("cut.avro").write_bytes(valid_file.read_bytes()[:-lost_bytes])
    with pytest.raises(Exception, match="cut.avro"):
        avro_files.import_avro(folder / "files", ORDERS, folder / "orders")
    assert not (folder / "orders" / "events").exists()


def test_failed_write_publishes_nothing_and_can_be_retried(spark, folder):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise InterruptedError

    target = folder / "table"
    with pytest.raises(InterruptedError):
        target.publish(write_then_fail)
    assert folder.names() == []
    assert values(target.store(spark.range(3)), "id") == [0, 1, 2]


def test_empty_directory_is_not_treated_as_published_output(spark, folder):
    with pytest.raises(FileExistsError, match="empty folder"):
        folder.create().store(spark.range(3))
