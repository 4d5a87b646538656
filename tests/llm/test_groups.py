"""Tests for salted joins on skewed data, where one hot key holds a third of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import groups
from kerbflow.llm.groups import salted_left_join
from kerbflow.llm.steps import stored_steps
from kerbflow.session import session_settings
from tests.llm.corpus import to_multiset

N_ROWS = 6000

# Simulate a corpus with too many groups to broadcast.
_FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def rows(spark) -> DataFrame:
    group_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 != 1 THEN id div 4 END"
    return spark.range(N_ROWS).selectExpr(f"{group_expr} AS group", "id")


def min_id_per_group(df: DataFrame) -> DataFrame:
    return df.filter("group != 7").groupBy("group").agg(F.min("id").alias("leader"))


def largest_task_share(joined: DataFrame) -> float:
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("leader").alias("n")
    )
    return max(row.n for row in partition_counts.collect()) / N_ROWS


def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, rows):
    with session_settings(spark, _FORCE_SHUFFLE_CONF), stored_steps(spark) as store:
        unsalted = rows.join(min_id_per_group(rows), "group", "left")
        salted = salted_left_join(
            store(rows), min_id_per_group(rows), "group", 20, store
        )
        assert to_multiset(salted) == to_multiset(unsalted)
        assert largest_task_share(unsalted) > 1 / 3
        assert largest_task_share(salted) < 1 / 8


def test_number_of_broadcast_hot_keys_is_bounded(spark, rows, monkeypatch):
    monkeypatch.setattr(groups, "MAX_CROWDED_KEYS", 10)
    stored_dfs = []
    with stored_steps(spark) as store:

        def store_spy(df: DataFrame) -> DataFrame:
            stored_dfs.append(store(df))
            return stored_dfs[-1]

        assert (
            salted_left_join(
                rows, min_id_per_group(rows), "group", 1, store_spy
            ).count()
            == N_ROWS
        )
        assert [to_multiset(df) for df in stored_dfs] == [{(-1, 4): 1}]
