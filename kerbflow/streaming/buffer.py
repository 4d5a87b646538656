"""A replay buffer with retention based on ingestion time."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.functions.clock import HOUR_S, MICROS_PER_SECOND, slot_number
from kerbflow.sources.storage import Folder

logger = logging.getLogger(__name__)

_HOUR_MICROS = HOUR_S * MICROS_PER_SECOND


@dataclass(frozen=True)
class ExpiryReport:
    """Result of an expiry. ``left_over`` lists obsolete, undeleted folders from earlier runs."""

    expired_rows: int
    remaining_rows: int
    left_over: list[str]


@dataclass(frozen=True)
class _ExpiryMarker:
    """A committed expiry of the batches up to ``batch``, with ``limit`` as its cutoff.

    ``survivors`` holds the rows retained from the cutoff hour and supersedes its partitions.
    """

    batch: int
    limit: int
    survivors: Folder

    def replaces(self, batch_id: int, hour: int) -> bool:
        return batch_id <= self.batch and hour <= self.limit // _HOUR_MICROS


class ReplayBuffer:
    """Stores rows as ``arrivals/batch=<n>/hour=<h>``, partitioned by ``ingestion_time`` hour.

    An expiry rewrites only the hour containing the cutoff and commits with a single rename.
    Obsolete folders are deleted after the commit, and only if this instance wrote them.
    """

    def __init__(self, folder: Folder, schema: StructType):
        self._arrivals = folder / "arrivals"
        self._survivors = folder / "survivors"
        self._schema = schema
        self._written_here: set[Folder] = set()

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to the buffer. Idempotent per ``batch_id``."""
        hourly_df = batch_df.withColumn("hour", slot_number("ingestion_time", HOUR_S))
        batch_folder = self._arrivals / f"batch={batch_id}"
        if batch_folder.publish_table(hourly_df.hint("rebalance", "hour"), ["hour"]):
            self._written_here.update(batch_folder.numbered("hour").values())

    def read(self) -> DataFrame:
        intact_folders, retained_folders = self._current()
        intact_df = self._arrivals.read_table(self._schema, only=list(intact_folders))
        return intact_df.union(
            self._survivors.read_table(self._schema, only=retained_folders)
        )

    def expire(self, before: datetime) -> ExpiryReport:
        """Drop rows ingested strictly ``before`` the given time. The cutoff never moves back."""
        cutoff = (before - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)
        cutoff = max([cutoff, *(expiry.limit for expiry in self._expiries())])
        last_batch_id = max(self._arrivals.numbered("batch"), default=-1)
        buffered_df = self.read()
        count_before = buffered_df.count()

        target = self._survivors / f"batch={last_batch_id}" / f"limit={cutoff}"
        bounds = (cutoff, cutoff - cutoff % _HOUR_MICROS + _HOUR_MICROS - 1)
        in_range = F.col("ingestion_time").between(
            *(F.timestamp_micros(F.lit(ts)) for ts in bounds)
        )
        if not target.exists() and target.publish_table(buffered_df.filter(in_range)):
            self._written_here.add(target)

        all_folders = {
            *self._hours(),
            *(expiry.survivors for expiry in self._expiries()),
        }
        obsolete_folders = all_folders.difference(*self._current())
        orphaned_paths = sorted(
            folder.path for folder in obsolete_folders - self._written_here
        )
        for folder in obsolete_folders & self._written_here:
            folder.remove()
            self._written_here.remove(folder)

        count_after = self.read().count()
        logger.info(
            "%d rows expired and %d remain", count_before - count_after, count_after
        )
        if orphaned_paths:
            logger.warning(
                "expired folders of earlier runs await removal: %s",
                " ".join(orphaned_paths),
            )
        return ExpiryReport(count_before - count_after, count_after, orphaned_paths)

    def _hours(self) -> dict[Folder, tuple[int, int]]:
        return {
            folder: (batch_id, hour)
            for batch_id, batch_folder in self._arrivals.numbered("batch").items()
            for hour, folder in batch_folder.numbered("hour").items()
        }

    def _expiries(self) -> list[_ExpiryMarker]:
        return [
            _ExpiryMarker(batch_id, cutoff, folder)
            for batch_id, batch_folder in self._survivors.numbered("batch").items()
            for cutoff, folder in batch_folder.numbered("limit").items()
        ]

    def _current(self) -> tuple[list[Folder], list[Folder]]:
        """Return the intact hour partitions and the folder written by the latest expiry, if any."""
        latest_expiry = self._expiries()[-1:]
        partitions = self._hours().items()
        intact_folders = [
            folder
            for folder, key in partitions
            if not any(e.replaces(*key) for e in latest_expiry)
        ]
        return intact_folders, [expiry.survivors for expiry in latest_expiry]
