"""CLI tests, run in-process against the test Spark session."""

import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbflow.cli import main
from kerbflow.plans.catalog import PLANS
from kerbflow.streaming.services import SERVICES
from tests.rows import HOUR, NOON, to_arrow_table, to_epoch_millis, order, values


def test_list_prints_all_jobs(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name} " in stdout for name in PLANS)


def test_documented_jobs_match_catalog():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(PLANS)


def test_run_applies_scope_filters_and_saves_result(spark, arriving, folder):
    arriving.add(order_events=[order(), order(time=-2 * HOUR), order(zone_id="hills")])
    scope_args = ["--as-of", "2025-03-08T12:00Z", "--hours", "1", "--zones", "harbour"]
    main(["run", "orders_by_zone", arriving.path, "--save", folder.path, *scope_args])
    assert values(spark.read.parquet(folder.path), "zone_id", "orders_placed") == [
        ("harbour", 1)
    ]


def test_run_rejects_unsupported_job_option(empty_dir):
    with pytest.raises(SystemExit, match="does not take: hours"):
        main(["run", "order_timeline", empty_dir, "--hours", "2"])


@pytest.mark.parametrize(
    "name", ["dashboard_refresh", "feed_freshness", "expire_ping_buffer"]
)
def test_point_in_time_jobs_require_as_of(empty_dir, name):
    with pytest.raises(SystemExit, match="needs --as-of"):
        main(["run", name, empty_dir])


def test_stream_requires_broker_or_captured_messages(folder):
    with pytest.raises(SystemExit, match="spark.kerbflow.orders.servers"):
        main(["stream", folder.path])


def test_all_streaming_services_run_concurrently(spark, awkward_dir, folder):
    main(
        [
            "stream",
            folder.path,
            "--captured",
            awkward_dir,
            "--once",
            "--with",
            *SERVICES,
        ]
    )
    for output in (
        "order_events.parquet",
        "orders_quarantine",
        "revenue",
        "anomalies",
        "sessions",
    ):
        assert spark.read.parquet((folder / output).path).count() > 0
    assert spark.table("live_recent_couriers").count() == 20
    assert spark.streams.active == []

    main(["report", folder.path])
    assert spark.read.parquet((folder / "reports/run=1/fleet_summary").path).count() > 0


def test_import_and_consolidate_read_local_directories(tmp_path, capsys):
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    event = order() | dict.fromkeys(
        ["event_time", "ingestion_time"], to_epoch_millis(NOON)
    )
    (source_dir / "export.json").write_text(json.dumps([event, {}]))
    pq.write_table(
        to_arrow_table("order_events", [order(), order()]),
        source_dir / "landed.parquet",
    )

    main(["import", "orders", str(source_dir), str(tmp_path / "imported")])
    assert "imported_events=1, rejected_events=1" in capsys.readouterr().out
    main(["consolidate", "orders", str(source_dir), str(tmp_path / "consolidated")])
    assert "2 events, 0 unreadable files" in capsys.readouterr().out
