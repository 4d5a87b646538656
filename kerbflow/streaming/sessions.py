"""Streaming sessionisation of courier activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics.sessions import add_session_bounds
from kerbflow.feeds import DELIVERING, MAX_PING_GAP_S, OFFLINE
from kerbflow.functions.events import has_status
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.ranking import first_row_per_key
from kerbflow.streaming.dedupe import EventTimeDeduplicator
from kerbflow.streaming.job import ROCKSDB_STATE_CONF, StreamJob

_OUTPUT_NAME = "sessions"

# The state store names each aggregation buffer after its aggregate function.
_SAVED_TOTALS = {"count": "pings", "sum": "delivering_pings"}

# Merge sessions within each partition first, so partial sessions are shuffled instead of pings.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _select_online_pings(pings: DataFrame) -> DataFrame:
    delivering = has_status(DELIVERING).cast("int").alias("delivering")
    online_pings = pings.filter(~has_status(OFFLINE))
    return online_pings.select("event_id", "courier_id", "event_time", delivering)


class CourierSessions:
    """Starts queries that append each session to ``sessions`` once the watermark passes its end.

    Pings that exceed the job's allowed lateness are written to ``online_pings_late`` instead.
    """

    def __init__(
        self, job: StreamJob, raw_pings: DataFrame, gap_s: int = MAX_PING_GAP_S
    ):
        self._job = job
        self._gap_s = gap_s
        columns = (
            "event_id",
            "courier_id",
            "event_time",
            "ingestion_time",
            "courier_status",
        )
        online_pings = EventTimeDeduplicator(
            job, "online_pings", raw_pings.select(*columns), _select_online_pings
        ).start()
        job.finish_stage()
        sessions = (
            online_pings.stream()
            .withWatermark("event_time", job.lateness)
            .groupBy("courier_id", F.session_window("event_time", f"{gap_s} seconds"))
            .agg(
                *alias_columns(pings=F.count("*"), delivering_pings=F.sum("delivering"))
            )
        )
        settings = ROCKSDB_STATE_CONF | _LOCAL_SESSION_MERGE_CONF
        self._read_back = job.append(
            add_session_bounds(sessions, gap_s), _OUTPUT_NAME, settings=settings
        )

    def closed(self) -> DataFrame:
        return self._read_back()

    def open(self) -> DataFrame:
        """Read the open sessions from the query's state store."""
        checkpoint = self._job.progress(_OUTPUT_NAME)
        if not (checkpoint / "commits").names():
            return self.closed().limit(0)
        state = (
            self._job.spark.read.format("statestore")
            .load(checkpoint.path)
            .select("value.*")
        )
        if {*state.columns} != {"courier_id", "session_window", *_SAVED_TOTALS}:
            raise ValueError(
                f"the state in {checkpoint.path} has the unknown layout {state.columns}"
            )
        return add_session_bounds(state.withColumnsRenamed(_SAVED_TOTALS), self._gap_s)

    def all(self) -> DataFrame:
        """Return closed and open sessions, deduplicating any that close during the read."""
        sessions = self.open().unionByName(self.closed())
        return first_row_per_key(
            sessions, ["courier_id", "session_start"], [F.desc("pings")]
        )
