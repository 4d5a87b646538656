"""Tests common to all reports: the CLI, batch size limits and executors without kerbflow."""

import re
import subprocess
import sys

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from kerbflow.llm.__main__ import REPORTS, main
from kerbflow.llm.batches import slice_by_size
from kerbflow.session import session_settings
from tests.compare import get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS

_STANDALONE_UNPICKLE_SCRIPT = """
import pathlib, pickle, sys
sys.modules["kerbflow"] = None
for task in pathlib.Path().glob("*.task"):
    pickle.loads(task.read_bytes())
"""


def test_cli_writes_report(spark, odd_corpus, folder):
    main(["license_notices", odd_corpus, folder.path])
    assert spark.read.parquet(folder.path).count() == len(EDGE_CASE_ROWS)


@given(st.lists(st.integers(0, 30)))
def test_batches_cover_all_rows_and_only_single_row_batches_exceed_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in slice_by_size(np.array(sizes, int), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch) <= 20 or len(batch) == 1 for batch in batches)


@pytest.mark.slow
def test_reports_do_not_require_cross_joins_default_conf_or_package_on_executors(
    spark, odd_corpus, tmp_path, monkeypatch
):
    pickled_tasks = []
    original_dumps = CloudPickleSerializer.dumps

    def dumps_spy(serializer, task):
        payload = original_dumps(serializer, task)
        # A large task is pickled twice: directly, then as a Broadcast handle only Spark can load.
        if not isinstance(task, Broadcast):
            pickled_tasks.append(payload)
        return payload

    monkeypatch.setattr(CloudPickleSerializer, "dumps", dumps_spy)
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.execution.arrow.useLargeVarTypes": "true",
    }
    with session_settings(spark, conf_overrides):
        conf_before = spark.conf.getAll
        for report in REPORTS:
            df = report(spark, odd_corpus)
            assert len(df.collect()) == len(EDGE_CASE_ROWS)
            assert not re.search("Cartesian|NestedLoop", get_physical_plan(df))
        assert spark.conf.getAll == conf_before

    assert pickled_tasks
    for i, task in enumerate(pickled_tasks):
        (tmp_path / f"{i}.task").write_bytes(task)
    subprocess.run(
        [sys.executable, "-c", _STANDALONE_UNPICKLE_SCRIPT], cwd=tmp_path, check=True
    )
