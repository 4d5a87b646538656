"""Read and write Kafka-compatible topics. Requires the spark-sql-kafka package on the cluster."""

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import Feed
from kerbflow.sources.files import path_to_glob

# Kafka source column -> its name in this library.
_MESSAGE_COLUMN_MAPPING = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "enqueued_at",
    "key": "msg_key",
    "value": "msg_value",
}

_RECORD_COLUMNS = ("partition", "key", "value")
_TOPIC_SETTINGS = ("servers", "topic", "username", "password")
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the topic capture schema."""
    return records.select(*_MESSAGE_COLUMN_MAPPING).withColumnsRenamed(
        _MESSAGE_COLUMN_MAPPING
    )


def iter_producer_batches(capture_df: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch of Kafka sink records per file of a stored topic capture, in path order.

    Ordering within a Kafka partition is preserved only if one task writes to it at a time.
    """
    for path in sorted(capture_df.inputFiles()):
        messages = capture_df.sparkSession.read.schema(capture_df.schema).parquet(
            path_to_glob(path)
        )
        sorted_df = messages.repartition("msg_partition").sortWithinPartitions(
            "msg_offset"
        )
        yield sorted_df.select("msg_partition", "msg_key", "msg_value").toDF(
            *_RECORD_COLUMNS
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with its own credentials, accessed over TLS with SASL/PLAIN.

    ``starting_offsets`` applies only to the first run; restarts resume from the checkpoint.
    Messages are keyed by zone, so a busy zone causes partition skew. ``max_records_per_task``
    splits a skewed partition across several tasks.
    """

    servers: str
    name: str
    username: str
    password: str = field(repr=False)
    starting_offsets: str = "latest"
    max_records_per_task: int = 1_000_000
    max_records_per_batch: int | None = None

    def connection_options(self) -> dict[str, str]:
        credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_PLAIN_LOGIN_MODULE} required {credentials};",
        }

    def subscription_options(self) -> dict[str, str]:
        options = {
            **self.connection_options(),
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "groupIdPrefix": "kerbflow",
            "maxRecordsPerPartition": str(self.max_records_per_task),
        }
        if self.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_records_per_batch)
        return options

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return the topic's messages as a streaming DataFrame."""
        reader = spark.readStream.format("kafka").options(**self.subscription_options())
        return from_kafka_records(reader.load())

    def publish(self, capture_df: DataFrame) -> None:
        """Write a stored capture to the topic in offset order. Task retries may send duplicates."""
        for records in iter_producer_batches(capture_df):
            writer = records.write.format("kafka").mode("append")
            writer.options(**self.connection_options(), topic=self.name).save()


def get_configured_topic(spark: SparkSession, feed: Feed) -> KafkaTopic | None:
    """Return the topic configured by ``spark.kerbflow.<feed>.{servers,topic,username,password}``.

    Returns None if none of these keys is set. Spark redacts ``password`` settings in its logs.
    """
    config_keys = [f"spark.kerbflow.{feed.name}.{key}" for key in _TOPIC_SETTINGS]
    values = [spark.conf.get(key, None) for key in config_keys]
    if not any(values):
        return None
    if missing := [key for key, value in zip(config_keys, values) if not value]:
        raise ValueError(f"the {feed.name} topic also needs {', '.join(missing)}")
    return KafkaTopic(*values)
