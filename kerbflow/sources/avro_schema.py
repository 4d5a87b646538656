"""Avro record schemas, derived from Spark schemas to keep the two in sync."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql.types import StructType

from kerbflow.feeds import Feed
from kerbflow.sources.conform import COLUMN_DEFAULTS

NAMESPACE = "kerbflow.v1"

_AVRO_TYPES = {
    "string": "string",
    "int": "int",
    "bigint": "long",
    "double": "double",
    "boolean": "boolean",
    "timestamp": {"type": "long", "logicalType": "timestamp-millis"},
}

# Column name -> published Avro enum type name.
_ENUM_NAMES = {
    "event_type": "OrderEventType",
    "cancellation_reason": "CancellationReason",
    "courier_status": "CourierStatus",
    "vehicle_type": "VehicleType",
    "network_type": "NetworkType",
}


def record_schema(
    name: str,
    schema: StructType,
    enums: Mapping[str, Sequence[str]],
    defaults: Mapping[str, Any] = COLUMN_DEFAULTS,
) -> dict[str, Any]:
    """Build a flat Avro record schema. Nullable columns become a union of null and their type."""
    fields = []
    for column in schema:
        avro_type = _AVRO_TYPES[column.dataType.simpleString()]
        if column.name in enums:
            symbols = list(enums[column.name])
            avro_type = {
                "type": "enum",
                "name": _ENUM_NAMES[column.name],
                "symbols": symbols,
            }
        field = {
            "name": column.name,
            "type": ["null", avro_type] if column.nullable else avro_type,
        }
        if column.nullable or column.name in defaults:
            field["default"] = defaults.get(column.name)
        fields.append(field)
    return {"type": "record", "name": name, "namespace": NAMESPACE, "fields": fields}


def wire_schema(feed: Feed) -> dict[str, Any]:
    """Return the Avro schema of the feed's broker messages."""
    return record_schema(feed.record_name, feed.schema, feed.enums)
