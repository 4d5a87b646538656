"""Replay a stored table as a stream, in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.sources.storage import Folder


class Replay:
    """Replays rows in batches of roughly equal size, split on the timestamp column ``clock``.

    Calling ``release`` emits batches to ``stream`` with their rows unchanged. Progress is persisted
    in ``folder``, so a new ``Replay`` on the same folder resumes where the last one stopped.
    Batches from later ``cut`` calls are queued after earlier ones.
    """

    def __init__(self, schema: StructType, clock: str, folder: Folder, batches: int):
        self._clock = clock
        self._batches = batches
        self._waiting = folder / "waiting"
        self._released = (folder / "released").create()
        reader = folder.spark.readStream.schema(schema)
        self.stream = reader.option("recursiveFileLookup", True).parquet(
            self._released.path
        )

    def cut(self, df: DataFrame, sequence_number: int) -> None:
        """Split ``df`` into batches and enqueue them. Idempotent per ``sequence_number``."""
        batched_df = _with_batch(df, self._clock, self._batches)
        (self._waiting / f"cut={sequence_number}").publish_table(batched_df, ["batch"])

    @property
    def pending(self) -> int:
        return len(self._queue())

    def release(self, batches: int = 1) -> None:
        """Release up to ``batches`` pending batches to the stream."""
        for batch in self._queue()[:batches]:
            batch.rename(self._released.next_numbered("batch"))

    def _queue(self) -> list[Folder]:
        batch_groups = self._waiting.numbered("cut").values()
        return [
            batch
            for group in batch_groups
            for batch in group.numbered("batch").values()
        ]


def _with_batch(df: DataFrame, clock: str, batches: int) -> DataFrame:
    epoch_micros = F.unix_micros(clock)
    percentiles = [(i + 1) / batches for i in range(batches)]
    upper_bounds = (
        df.agg(F.percentile_approx(epoch_micros, percentiles, 1000)).first()[0] or []
    )
    return df.withColumn(
        "batch",
        sum(
            ((epoch_micros > bound).cast("int") for bound in upper_bounds[:-1]),
            F.lit(0),
        ),
    )
