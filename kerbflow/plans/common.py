"""Shared helpers and defaults for the built-in jobs."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from kerbflow.sources.replay import Replay
from kerbflow.sources.storage import Folder, resolve_output_folder
from kerbflow.sources.tables import Tables
from kerbflow.streaming.job import ALLOWED_LATENESS_MIN, StreamJob

# Default reporting time and training cutoff. Jobs never read the wall clock.
AS_OF = datetime(2025, 3, 8, 19, 30, tzinfo=UTC)
TRAIN_UNTIL = datetime(2025, 3, 8, tzinfo=UTC)


def stream_job(
    spark: SparkSession,
    name: str,
    out: str | None,
    live: bool = False,
    lateness_min: int = ALLOWED_LATENESS_MIN,
) -> StreamJob:
    """Create a streaming job that writes to ``out``, with a zero trigger interval if ``live``."""
    folder = resolve_output_folder(spark, out, name)
    return StreamJob(
        name, folder, live, interval="0 seconds", lateness_min=lateness_min
    )


def replay_tables(
    job: StreamJob,
    tables: Tables,
    *table_names: str,
    batches: int,
    clock: str = "ingestion_time"
) -> list[Replay]:
    """Create a replay for each table, queuing its new files as ``batches`` micro-batches."""
    replays = []
    with StreamJob(job.qualified("replay"), job.folder / "replay") as staging_job:
        for table in table_names:
            stream_df = tables.stream(table)
            replays.append(
                Replay(stream_df.schema, clock, staging_job.folder / table, batches)
            )
            staging_job.for_each_batch(stream_df, table, replays[-1].cut)
        staging_job.catch_up()
    return replays


def resolve_snapshot_folder(
    tables: Tables, out: str | None, name: str, *table_names: str, options: str = ""
) -> Folder:
    """Return the output folder for a snapshot built from the full contents of ``table_names``.

    The folder is ``out/name``, then ``out/name_v2`` and so on as the tables or ``options`` change.
    """
    folder = resolve_output_folder(tables.spark, out, name)
    return folder.edition(name, tables.describe_files(*table_names) + options)
