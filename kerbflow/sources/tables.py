"""Read platform tables from a data folder. Each is a Parquet file or folder ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbflow.feeds import COURIERS, ORDERS
from kerbflow.sources.storage import Folder

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, enqueued_at timestamp, msg_key binary, msg_value binary"

# Explicit schemas avoid a footer-reading inference job per table, and file streams require them.
SCHEMAS = {
    ORDERS.table: ORDERS.schema,
    COURIERS.table: COURIERS.schema,
    ORDERS.message_table: MESSAGE_SCHEMA,
    COURIERS.message_table: MESSAGE_SCHEMA,
    "json_exports": "file_path string, modified_at timestamp, body string",
    "order_blobs": "file_path string, modified_at timestamp, content binary",
    "avro_exports": "file_path string, modified_at timestamp, content binary",
    "window_revisions": (
        "revision_id bigint, output string, window_start timestamp, window_end timestamp, "
        "zone_id string, segment string, newest_event_time timestamp, counted_rows bigint, "
        "measures string"
    ),
    "zones": "zone_id string, lat double, lon double, weight double",
    "restaurants": "restaurant_id string, zone_id string, lat double, lon double",
    "couriers": "courier_id string, zone_id string, vehicle string, lat double, lon double",
}


def stream_parquet(source: Folder, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder or a single file as a streaming DataFrame."""
    path = source.path
    if source.is_file():
        # File streams accept only folders and globs; {name} is a glob matching one file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return source.spark.readStream.schema(schema).parquet(path)


class Tables:
    """Reads the tables in a data folder as batch or streaming DataFrames."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._root = Folder(spark, str(data_dir))

    def location(self, table: str) -> Folder:
        return self._root / f"{table}.parquet"

    def describe_files(self, *tables: str) -> str:
        """Return a fingerprint that changes whenever any of the tables changes."""
        return "\n".join(self.location(table).describe_files() for table in tables)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.location(table).path)

    def read_as_stored(self, table: str) -> DataFrame:
        """Read the table with the merged schema of its files instead of the declared schema."""
        return self.spark.read.option("mergeSchema", True).parquet(
            self.location(table).path
        )

    def stream(self, table: str) -> DataFrame:
        return stream_parquet(self.location(table), SCHEMAS[table])

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS.table)

    @property
    def pings(self) -> DataFrame:
        return self.read(COURIERS.table)

    @property
    def zones(self) -> DataFrame:
        return self.read("zones")

    @property
    def restaurants(self) -> DataFrame:
        return self.read("restaurants")

    @property
    def couriers(self) -> DataFrame:
        return self.read("couriers")

    @property
    def order_stream(self) -> DataFrame:
        return self.stream(ORDERS.table)

    @property
    def ping_stream(self) -> DataFrame:
        return self.stream(COURIERS.table)
