"""Constants and schemas for the order and courier event feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Order event types. LIFECYCLE defines both the step order and the Avro enum symbol order.
PLACED = "ORDER_PLACED"
CONFIRMED = "ORDER_CONFIRMED"
PREPARING = "ORDER_PREPARING"
ASSIGNED = "COURIER_ASSIGNED"
PICKED_UP = "COURIER_PICKED_UP"
DELIVERED = "ORDER_DELIVERED"
CANCELLED = "ORDER_CANCELLED"
LIFECYCLE = (PLACED, CONFIRMED, PREPARING, ASSIGNED, PICKED_UP, DELIVERED, CANCELLED)

# Courier statuses.
IDLE = "ONLINE_IDLE"
ON_PICKUP = "ONLINE_PICKUP"
DELIVERING = "ONLINE_DELIVERING"
OFFLINE = "OFFLINE"
STATUSES = (IDLE, ON_PICKUP, DELIVERING, OFFLINE)

# Codes agreed with producers. Other spellings occur and are preserved as is.
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "DIGITAL_WALLET", "CASH")
PLATFORMS = ("IOS", "ANDROID", "WEB")
VEHICLES = ("BICYCLE", "MOTORCYCLE", "CAR", "SCOOTER")
NO_SIGNAL = "NO_SIGNAL"

# Maps the feed's network types to the enum symbols used in files, which cannot start with a digit.
NETWORK_SYMBOLS = {"5G": "FIVE_G", "4G": "FOUR_G", "3G": "THREE_G"}

# Plausibility thresholds for values reported by producers.
MAX_DURATION_S = 7200
MAX_RIDE_S = 3600
REALISTIC_SPEED_KMH = 120
SUSPICIOUS_SPEED_KMH = 150
IMPOSSIBLE_SPEED_KMH = 200
LOW_BATTERY_PCT = 15
MAX_PING_GAP_S = 30
LATE_AFTER_S = 60

# Retention period for location data stored outside the landed feed.
RETENTION_HOURS = 72


@dataclass(frozen=True, eq=False)
class Feed:
    """An event feed definition. Field order matters: messages are Avro records without a header."""

    name: str
    record_name: str
    table: str
    message_table: str
    schema: StructType
    enums: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]


ORDERS = Feed(
    name="orders",
    record_name="OrderLifecycleEvent",
    table="order_events",
    message_table="order_messages",
    schema=StructType(
        [
            StructField("event_id", StringType(), False),
            StructField("order_id", StringType(), False),
            StructField("restaurant_id", StringType(), False),
            StructField("courier_id", StringType()),
            StructField("zone_id", StringType(), False),
            StructField("event_type", StringType(), False),
            StructField("event_time", TimestampType(), False),
            StructField("ingestion_time", TimestampType(), False),
            StructField("order_value_cents", IntegerType(), False),
            StructField("delivery_fee_cents", IntegerType(), False),
            StructField("item_count", IntegerType(), False),
            StructField("payment_method", StringType(), False),
            StructField("platform", StringType(), False),
            StructField("is_duplicate", BooleanType(), False),
            StructField("estimated_delivery_time", LongType()),
            StructField("actual_delivery_time", LongType()),
            StructField("prep_duration_seconds", IntegerType()),
            StructField("delivery_duration_seconds", IntegerType()),
            StructField("customer_rating", IntegerType()),
            StructField("cancellation_reason", StringType()),
        ]
    ),
    enums={"event_type": LIFECYCLE},
)

COURIERS = Feed(
    name="couriers",
    record_name="CourierLocationEvent",
    table="courier_pings",
    message_table="courier_messages",
    schema=StructType(
        [
            StructField("event_id", StringType(), False),
            StructField("courier_id", StringType(), False),
            StructField("order_id", StringType()),
            StructField("zone_id", StringType(), False),
            StructField("event_time", TimestampType(), False),
            StructField("ingestion_time", TimestampType(), False),
            StructField("latitude", DoubleType(), False),
            StructField("longitude", DoubleType(), False),
            StructField("speed_kmh", DoubleType(), False),
            StructField("heading_degrees", DoubleType(), False),
            StructField("courier_status", StringType(), False),
            StructField("vehicle_type", StringType(), False),
            StructField("battery_pct", IntegerType(), False),
            StructField("network_type", StringType(), False),
            StructField("is_duplicate", BooleanType(), False),
        ]
    ),
)

FEEDS = (ORDERS, COURIERS)
