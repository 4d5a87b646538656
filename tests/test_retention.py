"""Tests for retention of buffered pings, staging extracts and window revisions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbflow.plans import retention as plans
from kerbflow.sources.storage import Folder
from kerbflow.streaming.buffer import ExpiryReport, ReplayBuffer
from kerbflow.streaming.compaction import CompactedLog
from kerbflow.streaming.dedupe import EventTimeDeduplicator
from tests.rows import (
    HOUR,
    MINUTE,
    at,
    to_dataframe,
    make_ping,
    pings,
    make_revision,
    values,
)


def read_stored_event_times(folder: Folder) -> list:
    files = Path(folder.path).rglob("part-*.parquet")
    return sorted(
        time for file in files for time in pq.read_table(file)["event_time"].to_pylist()
    )


def test_expiry_deletes_old_pings_and_retains_those_at_cutoff(spark, arriving, folder):
    times = [
        -2 * HOUR,
        0,
        30 * MINUTE - 0.001,
        30 * MINUTE,
        30 * MINUTE,
        HOUR,
        9 * HOUR,
    ]
    arriving.add(courier_pings=[make_ping(time=time) for time in times])
    options = {"as_of": at(90 * MINUTE), "hours": 1, "out": folder.path}
    for _ in range(2):
        retained_df = plans.expire_ping_buffer(spark, arriving.path, **options)
        assert (
            values(retained_df, "event_time")
            == read_stored_event_times(folder)
            == [*map(at, times[3:])]
        )


def test_rerun_adds_new_pings_and_reports_prior_run_files_without_deleting_them(folder):
    first_run = ReplayBuffer(folder, pings().schema)
    first_run.add(
        pings(
            make_ping(time=0),
            make_ping(time=60),
            make_ping(time=HOUR),
            make_ping(time=3 * HOUR),
        ),
        0,
    )
    assert first_run.expire(at(30)) == ExpiryReport(1, 3, [])

    second_run = ReplayBuffer(folder, pings().schema)
    second_run.add(pings(make_ping(time=10), make_ping(time=2 * HOUR + 1)), 1)
    report = second_run.expire(at(2 * HOUR))
    assert (report.expired_rows, report.remaining_rows, len(report.left_over)) == (
        3,
        2,
        2,
    )
    assert all(Path(path).exists() for path in report.left_over)
    assert second_run.expire(at(0)).expired_rows == 0
    assert values(second_run.read(), "event_time") == [at(2 * HOUR + 1), at(3 * HOUR)]


def test_expiry_interrupted_before_delete_causes_no_data_loss_or_duplicates(
    folder, monkeypatch
):
    def failing_remove(_folder):
        raise InterruptedError

    buffer = ReplayBuffer(folder, pings().schema)
    buffer.add(pings(make_ping(time=0), make_ping(time=60), make_ping(time=HOUR)), 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "remove", failing_remove)
        buffer.expire(at(30))
    assert values(buffer.read(), "event_time") == [at(60), at(HOUR)]
    assert buffer.expire(at(30)) == ExpiryReport(0, 2, [])
    assert read_stored_event_times(folder) == [at(60), at(HOUR)]


def test_deduplicator_expires_its_own_batches_after_three_days(job, folder):
    deduplicator = EventTimeDeduplicator(job, "extract", pings(), lambda df: df)
    for batch_id, hours in enumerate([0, 48, 73]):
        deduplicator.land(pings(make_ping(time=hours * HOUR)), batch_id)
    assert read_stored_event_times(folder) == [at(48 * HOUR), at(73 * HOUR)]


def test_compaction_rerun_includes_new_revisions(spark, rerun):
    open_revisions = [
        make_revision(1, 0, 60),
        make_revision(2, 0, 7 * MINUTE - 0.001),
    ] * 2
    retained_df = rerun(plans.expire_window_revisions, window_revisions=open_revisions)
    assert values(retained_df, "revision_id", "is_closed") == [(1, False), (2, False)]
    retained_df = rerun(
        plans.expire_window_revisions,
        window_revisions=[make_revision(3, 300, 7 * MINUTE)],
    )
    assert values(retained_df, "revision_id", "is_closed") == [(2, True), (3, False)]
    assert values(spark.table("latest_windows"), "revision_id") == [2, 3]


def test_compacted_log_reports_removed_rows_and_deletes_its_own_old_versions(folder):
    revisions_df = to_dataframe(
        "window_revisions", [make_revision(n, 0, HOUR) for n in (1, 2, 3, 3)]
    )
    CompactedLog(folder).compact(revisions_df)
    log = CompactedLog(folder)
    assert values(log.report(), "output", "kept", "removed") == [("revenue", 1, 2)]
    for _ in range(3):
        log.compact(log.read().select(*revisions_df.columns))
    assert values(log.report(), "kept", "removed") == [(1, 0)]
    assert list(folder.numbered("version")) == [1, 3, 4]
