"""Streaming upserts into a current-state table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics.state import StateSpec
from kerbflow.functions.clock import HOUR_S, slot_number
from kerbflow.operators.combine import union_by_name
from kerbflow.sources.storage import Folder
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.versioned_table import VersionedTable

COHORT_S = 6 * HOUR_S
NUM_BUCKETS = 8

# Above this many keys, Bloom filters return too many false positives to be worth probing.
PROBED_KEYS = 1000


class StateTable:
    """A table with one row per ``spec`` key, built from input with the schema of ``feed``.

    Each key is permanently assigned to a partition by its hash bucket and the ``cohort_s`` period
    in which it was first seen. A batch rewrites only the partitions that contain its keys, which
    avoids rewriting completed orders.

    A key is first looked up in the period of its incoming rows. Up to ``PROBED_KEYS`` unmatched
    keys are then checked against the Bloom filters of the other periods in their buckets, and only
    matching row groups are read. Above that limit, the key column of the other periods is scanned.
    """

    def __init__(
        self, folder: Folder, spec: StateSpec, feed: DataFrame, cohort_s: int = COHORT_S
    ):
        self._rule = spec
        self._cohort_s = cohort_s
        self._table = VersionedTable(folder, spec.observe(feed).schema, key=spec.key)

    def read(self) -> DataFrame:
        self._table.refresh()
        return self._rule.present(self._table.read()).drop("part")

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of feed rows. Idempotent: rows that were already merged have no effect."""
        self._table.refresh()
        bucket = F.pmod(F.hash(self._rule.key), NUM_BUCKETS)
        cohort = slot_number(self._rule.since, self._cohort_s) * NUM_BUCKETS + bucket
        updates = (
            self._rule.merge(self._rule.observe(batch))
            .withColumn("cohort", cohort)
            .persist()
        )
        try:
            if affected_partitions := self._parts_touched_by(updates):
                states = union_by_name([updates, self._table.read(affected_partitions)])
                partition_aggs = {"part": F.max("part"), "cohort": F.max("cohort")}
                merged = self._rule.merge(states, partition_aggs)
                partitioned = merged.withColumn(
                    "part", F.coalesce("part", "cohort")
                ).drop("cohort")
                self._table.commit(
                    partitioned.hint("rebalance", "part"), self._table.version + 1
                )
        finally:
            updates.unpersist()

    def _parts_touched_by(self, updates: DataFrame) -> set[int]:
        key = self._rule.key
        batch_partitions = _collect_partition_ids(updates.select("cohort"))
        unmatched = updates.join(
            self._table.read(batch_partitions).select(key), key, "left_anti"
        )
        if not (other_partitions := self._table.parts - batch_partitions):
            return batch_partitions
        probe_rows = unmatched.select(key, "cohort").limit(PROBED_KEYS + 1).collect()
        if len(probe_rows) > PROBED_KEYS:
            matched = self._table.read(other_partitions).join(updates, key, "left_semi")
        else:
            buckets = {row["cohort"] % NUM_BUCKETS for row in probe_rows}
            candidates = self._table.read(
                {part for part in other_partitions if part % NUM_BUCKETS in buckets}
            )
            matched = candidates.filter(
                F.col(key).isin([row[key] for row in probe_rows])
            )
        return batch_partitions | _collect_partition_ids(matched.select("part"))


def _collect_partition_ids(df: DataFrame) -> set[int]:
    return {part for (part,) in df.distinct().collect()}


def start_upserts(
    job: StreamJob, output: str, stream: DataFrame, spec: StateSpec
) -> StateTable:
    table = StateTable(job.folder / output, spec, stream)
    job.for_each_batch(stream, output, lambda batch, _batch_id: table.merge(batch))
    return table
