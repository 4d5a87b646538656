"""Backfill the order feed from historical exports and publish it as a new version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import ORDERS
from kerbflow.operators.combine import union_labelled
from kerbflow.operators.ranking import first_row_per_key
from kerbflow.sources.conform import with_delivery_timestamps
from kerbflow.sources.json_files import extract_events
from kerbflow.sources.landing import publish_by_date
from kerbflow.sources.storage import Folder


def merge_order_history(landed_df: DataFrame, export_files: DataFrame) -> DataFrame:
    """Union landed and exported events, tagged by ``source``, and deduplicate on ``event_id``.

    Keeps the earliest ingested record. Ties prefer the landed record, then the lowest export file
    path and position.
    """
    combined_df = union_labelled(
        "source", {"landed": landed_df, "export": extract_events(export_files, ORDERS)}
    )
    order_by = ["ingestion_time", F.col("source") != "landed", "file_path", "position"]
    deduplicated_df = first_row_per_key(combined_df, ["event_id"], order_by)
    return with_delivery_timestamps(deduplicated_df.select(*ORDERS.columns, "source"))


def publish_backfill(
    landed_df: DataFrame, export_files: DataFrame, root: Folder, version: int
) -> DataFrame:
    """Publish the ``merge_order_history`` result to ``root/orders_v<version>`` and read it back.

    Consumers of other versions are not affected, and rerunning a published version is a no-op.
    """
    target = root / f"{ORDERS.name}_v{version}"
    published_df = publish_by_date(merge_order_history(landed_df, export_files), target)
    return published_df.select(*ORDERS.columns, "event_date", "source")
