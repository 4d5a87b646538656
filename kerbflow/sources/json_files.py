"""Read and write JSON files that each hold one array of events, with epoch millisecond times."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from kerbflow.feeds import Feed
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.ranking import top_rows
from kerbflow.sources.conform import (
    LEGACY_COLUMN_NAMES,
    conform_to_schema,
    has_required_fields,
    with_delivery_timestamps,
)
from kerbflow.sources.files import list_files
from kerbflow.sources.loads import Loads
from kerbflow.sources.storage import Folder, scratch_tables

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 200

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class ImportReport:
    files: int
    rejected_files: int
    imported_events: int
    rejected_events: int


def read_json_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's files as rows of ``file_path``, ``modified_at`` and ``body``."""
    body = F.col("content").cast("string").alias("body")
    return list_files(spark, path).select("file_path", "modified_at", body)


def build_dialect_schema(feed: Feed) -> StructType:
    """Build a JSON parsing schema that covers the feed's current and legacy column names."""
    column_types = {field.name: field.dataType for field in feed.schema}
    timestamp_cols = [
        name for name, data_type in column_types.items() if data_type == TimestampType()
    ]
    column_types |= dict.fromkeys(
        [*timestamp_cols, *LEGACY_COLUMN_NAMES.values()], LongType()
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _parse_json_array(body: Column) -> Column:
    """Return the elements as strings, or null unless ``body`` is exactly one complete JSON array.

    ``from_json`` ignores content after the first value. To detect it, the body's own hash, which
    the body cannot contain, is appended as a sentinel and must be parsed as the very next value.
    """
    sentinel = F.md5(body)
    wrapped_body = F.concat(F.lit("["), body, F.lit(',["'), sentinel, F.lit('"]]'))
    values = F.from_json(wrapped_body, "array<array<string>>", _STRICT_JSON_OPTIONS)
    return F.when(F.get(values, 1) == F.array(sentinel), F.get(values, 0))


def _parse_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per array element. A file with none yields one row with null ``position``."""
    body = F.col("body")
    # As text, a string containing JSON looks like an object. Masking escape sequences removes all
    # quotes from such a string, which distinguishes the two.
    masked_elements = F.when(
        body.contains("\\"), _parse_json_array(F.regexp_replace(body, r"\\.", "_"))
    )
    arrays = files.select(
        "file_path",
        *alias_columns(element=_parse_json_array(body), blanked=masked_elements),
    )
    pairs = F.arrays_zip("element", F.coalesce("blanked", "element").alias("blanked"))
    elements = arrays.select(
        "file_path",
        F.col("element").isNotNull().alias("readable"),
        F.posexplode_outer(pairs).alias("position", "pair"),
    ).withColumn(
        "element", F.when(F.col("pair.blanked").contains('"'), F.col("pair.element"))
    )
    # The generator blocks predicate pushdown, which would reparse the element once per column.
    event = F.inline_outer(F.array(F.from_json("element", build_dialect_schema(feed))))
    metadata_cols = ("file_path", "readable", "position")
    events = conform_to_schema(
        elements.select(*metadata_cols, event), feed, *metadata_cols
    )
    return events.withColumn("accepted", has_required_fields(feed))


def _filter_accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("accepted").drop("readable", "accepted")


def extract_events(files: DataFrame, feed: Feed) -> DataFrame:
    """Return valid events with their ``file_path`` and zero-based ``position`` in that file.

    Files that are not a complete JSON array are skipped. Events missing a required field are
    rejected individually.
    """
    return _filter_accepted(_parse_files(files, feed))


def import_files(
    files: DataFrame, feed: Feed, target: Folder
) -> tuple[DataFrame, ImportReport]:
    """Append events from files that have not been loaded yet to the Parquet table ``target``.

    Returns the full table and a cumulative report covering all files processed so far.
    """
    count_exprs = {
        "files": F.count_if(F.zeroifnull("position") == 0),
        "rejected_files": F.count_if(~F.col("readable")),
        "imported_events": F.count_if("accepted"),
        "rejected_events": F.count_if(
            F.col("position").isNotNull() & ~F.col("accepted")
        ),
    }
    table = Loads(target)
    with scratch_tables(target.spark) as store:
        parsed_df = store(_parse_files(table.not_taken(files), feed))
        events = with_delivery_timestamps(_filter_accepted(parsed_df)).drop("position")
        table.add(
            events, parsed_df.groupBy("file_path").agg(*alias_columns(**count_exprs))
        )
    totals = table.receipts().agg(*(F.zeroifnull(F.sum(name)) for name in count_exprs))
    report = ImportReport(*totals.first())
    has_rejections = report.rejected_files or report.rejected_events
    logger.log(
        logging.WARNING if has_rejections else logging.INFO,
        "%s: %s",
        target.path,
        report,
    )
    return table.read(events.schema), report


def export_sample(
    events: DataFrame, feed: Feed, target: Folder, size: int = SAMPLE_SIZE
) -> None:
    """Publish the ``size`` earliest rows, in order, as one JSON array in ``<table>.json``."""
    columns = [
        F.unix_millis(c.name).alias(c.name) if c.dataType == TimestampType() else c.name
        for c in feed.schema
    ]
    event_json = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias(
        "json"
    )
    sorted_json = F.sort_array(F.collect_list(F.struct("position", event_json)))["json"]
    sample_df = top_rows(events, ["event_time", "event_id", "ingestion_time"], size)
    body_df = sample_df.agg(
        F.concat(F.lit("["), F.array_join(sorted_json, ",\n"), F.lit("]"))
    )

    def write(path: str) -> None:
        body_df.write.text(path)
        folder = Folder(target.spark, path)
        (part_file,) = folder.names()
        (folder / part_file).rename(folder / f"{feed.table}.json")

    target.publish(write)
