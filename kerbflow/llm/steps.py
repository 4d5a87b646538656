"""Run an operator as a series of steps, each materialized to the cluster's shared storage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from kerbflow.session import session_settings
from kerbflow.sources.storage import Store, scratch_tables

_STEP_SETTINGS = {
    # Shuffle files are not read again once a step is materialized, so they can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a store for intermediate results that survive executor loss and are deleted on exit."""
    with session_settings(spark, _STEP_SETTINGS), scratch_tables(spark) as store:
        yield store
