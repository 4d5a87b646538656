"""Log compaction for window revisions, retaining only those that live views still need."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import MINUTE_S, seconds_between
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.lookup import join_dimension
from kerbflow.operators.ranking import first_row_per_key
from kerbflow.sources.storage import Folder, scratch_tables

logger = logging.getLogger(__name__)

# Minutes after its end time at which a window counts as closed, per output.
WINDOW_CLOSE_DELAY_MIN = {"revenue": 2, "cancellation": 3, "demand": 3, "supply": 3}
DEFAULT_WINDOW_CLOSE_DELAY_MIN = 5

_WINDOW_KEY_COLUMNS = ("output", "window_start", "window_end", "zone_id", "segment")


def _is_closed() -> Column:
    delay_min = F.lit(DEFAULT_WINDOW_CLOSE_DELAY_MIN)
    for output, output_delay_min in WINDOW_CLOSE_DELAY_MIN.items():
        delay_min = F.when(F.col("output") == output, output_delay_min).otherwise(
            delay_min
        )
    return seconds_between("window_end", "reached") >= delay_min * MINUTE_S


def get_window_states(revisions_df: DataFrame) -> DataFrame:
    """Return each window's ``revisions`` count, ``latest`` revision id and ``is_closed`` flag."""
    windows_df = revisions_df.groupBy(*_WINDOW_KEY_COLUMNS).agg(
        *alias_columns(
            revisions=F.count_distinct("revision_id"), latest=F.max("revision_id")
        )
    )
    max_time_df = revisions_df.groupBy("output").agg(
        F.max("newest_event_time").alias("reached")
    )
    return join_dimension(windows_df, max_time_df, "output").withColumn(
        "is_closed", _is_closed()
    )


def compact_revisions(revisions_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Keep the latest revision of closed windows and all revisions of open ones, deduplicated."""
    # Use a struct as the join key so that null segments compare equal.
    window_key = F.struct(*_WINDOW_KEY_COLUMNS).alias("window")
    keyed_states_df = states_df.select(window_key, "latest", "is_closed")
    is_latest = F.col("revision_id") == F.col("latest")
    joined_df = revisions_df.select("*", window_key).join(keyed_states_df, "window")
    retained_df = joined_df.filter(is_latest | ~F.col("is_closed"))
    flagged_df = retained_df.select(
        *revisions_df.columns, "is_closed", is_latest.alias("is_latest")
    )
    return first_row_per_key(flagged_df, ["revision_id"], ["output"])


def build_compaction_report(states_df: DataFrame) -> DataFrame:
    """Count the revisions ``kept`` and ``removed`` for each output."""
    kept_count = F.sum(F.when(F.col("is_closed"), 1).otherwise(F.col("revisions")))
    return states_df.groupBy("output").agg(
        *alias_columns(kept=kept_count, removed=F.sum("revisions") - kept_count)
    )


class CompactedLog:
    """Stores the compacted log as ``version=<n>/revisions``, alongside its compaction ``report``.

    Each version is published with a single rename, so readers never see a partial log. The last two
    versions written by this instance are retained; versions from other runs are never deleted.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._written_here: list[Folder] = []

    def compact(self, revisions_df: DataFrame) -> None:
        """Compact all of ``revisions_df`` into a new version, leaving the source unchanged."""
        version_folder = self._folder.next_numbered("version")
        with scratch_tables(version_folder.spark) as materialise:
            states_df = materialise(get_window_states(revisions_df))
            compacted_df = compact_revisions(revisions_df, states_df)
            report_df = build_compaction_report(states_df)
            if version_folder.publish_tables(
                {"revisions": compacted_df, "report": report_df}
            ):
                self._written_here.append(version_folder)
        while len(self._written_here) > 2:
            self._written_here.pop(0).remove()
        totals = self.report().agg(F.sum("kept"), F.sum("removed")).first()
        logger.info(
            "%s: %s revisions kept and %s removed", version_folder.path, *totals
        )

    def read(self) -> DataFrame:
        return self._newest("revisions")

    def report(self) -> DataFrame:
        return self._newest("report")

    def _newest(self, table_name: str) -> DataFrame:
        *_, version_folder = self._folder.numbered("version").values()
        return version_folder.spark.read.parquet((version_folder / table_name).path)
