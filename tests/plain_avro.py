"""Reference Avro binary codec for tests, following the specification one value at a time."""

import io
import json
import struct
from datetime import UTC, datetime, timedelta

from kerbflow.feeds import Feed
from tests.rows import at, to_epoch_millis


def encode_varint(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    continuation_bytes = []
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        continuation_bytes.append(low_bits + 128)
    return bytes([*continuation_bytes, zigzag])


def encode(row: dict, feed: Feed, **raw_fields: bytes) -> bytes:
    """Encode a row as an Avro record. ``raw_fields`` overrides the bytes of individual fields."""
    encoded_fields = {}
    for field in feed.schema:
        value = row[field.name]
        if value is None:
            body = b""
        elif field.name in feed.enums:
            body = encode_varint(feed.enums[field.name].index(value))
        elif isinstance(value, str):
            body = encode_varint(len(value.encode())) + value.encode()
        elif isinstance(value, bool):
            body = bytes([value])
        elif isinstance(value, float):
            body = struct.pack("<d", value)
        else:
            body = encode_varint(
                to_epoch_millis(value) if isinstance(value, datetime) else value
            )
        encoded_fields[field.name] = (
            encode_varint(value is not None) if field.nullable else b""
        ) + body
    return b"".join((encoded_fields | raw_fields).values())


class AvroReader(io.BytesIO):
    def take(self, size: int) -> bytes:
        if not 0 <= size <= len(self.getbuffer()) - self.tell():
            raise ValueError("length out of range")
        return self.read(size)

    def number(self, valid_range: range = range(-(2**63), 2**63)) -> int:
        zigzag = 0
        for byte_index in range(10):
            (byte,) = self.take(1)
            zigzag += byte % 128 * 128**byte_index
            decoded = -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
            if byte < 128:
                break
        if byte >= 128 or decoded not in valid_range:
            raise ValueError("number out of range")
        return decoded

    def text(self) -> str:
        return self.take(self.number()).decode()

    def value(self, type_name: str, symbols: tuple[str, ...] | None) -> object:
        if symbols:
            return symbols[self.number(range(len(symbols)))]
        readers = {
            "string": self.text,
            "bigint": self.number,
            "int": lambda: self.number(range(-(2**31), 2**31)),
            "double": lambda: struct.unpack("<d", self.take(8))[0],
            "boolean": lambda: bool([b"\0", b"\1"].index(self.take(1))),
            "timestamp": lambda: datetime.fromtimestamp(0, UTC)
            + timedelta(0, 0, 0, self.number()),
        }
        return readers[type_name]()

    def datum(self, avro_type: str | list | dict) -> object:
        """Read one value of the given Avro type. Timestamps are returned as epoch milliseconds."""
        if isinstance(avro_type, list):
            return self.datum(avro_type[self.number(range(len(avro_type)))])
        if isinstance(avro_type, dict):
            return self.value("bigint", avro_type.get("symbols"))
        return (
            None
            if avro_type == "null"
            else self.value(avro_type.replace("long", "bigint"), None)
        )


def decode(payload: bytes | None, feed: Feed) -> dict | None:
    """Decode one record, ignoring trailing bytes. Return None if it is missing or malformed."""
    reader, row = AvroReader(payload or b""), {}
    try:
        for field in feed.schema:
            has_value = not field.nullable or reader.number(range(2))
            type_name, symbols = field.dataType.simpleString(), feed.enums.get(
                field.name
            )
            row[field.name] = reader.value(type_name, symbols) if has_value else None
    except ValueError:
        return None
    return row


def read_container_header(content: bytes) -> dict[str, str]:
    """Return the header metadata of an Avro container file."""
    reader = AvroReader(content)
    assert reader.take(4) == b"Obj\1"
    return {reader.text(): reader.text() for _ in range(reader.number())}


def read_container_records(content: bytes) -> list[dict]:
    """Return the records in an Avro container file, or an empty list if it is corrupt."""
    reader = AvroReader(content.removeprefix(b"Obj\1"))
    rows = []
    try:
        header = {reader.text(): reader.text() for _ in range(reader.number())}
        fields = json.loads(header["avro.schema"])["fields"]
        sync_marker = reader.take(17)[1:]
        while reader.tell() < len(reader.getbuffer()):
            count, _size = reader.number(), reader.number()
            rows += [
                {f["name"]: reader.datum(f["type"]) for f in fields}
                for _ in range(count)
            ]
            if reader.take(16) != sync_marker:
                return []
    except (ValueError, KeyError):
        return []
    return rows


def build_container(schema: object, *blocks: list[bytes]) -> bytes:
    """Build an Avro container file from blocks of encoded records."""

    def add_length_prefix(content: bytes) -> bytes:
        return encode_varint(len(content)) + content

    sync_marker = bytes(range(16))
    header = (
        encode_varint(1)
        + add_length_prefix(b"avro.schema")
        + add_length_prefix(json.dumps(schema).encode())
        + encode_varint(0)
    )
    body = (
        encode_varint(len(block)) + add_length_prefix(b"".join(block)) + sync_marker
        for block in blocks
    )
    return b"".join([b"Obj\1", header, sync_marker, *body])


def as_messages(payloads: list[bytes | None], first_offset: int = 0) -> list[dict]:
    """Wrap payloads as captured Kafka message rows with consecutive offsets."""
    return [
        {
            "msg_offset": offset,
            "msg_partition": offset % 2,
            "enqueued_at": at(offset),
            "msg_key": None,
            "msg_value": payload,
        }
        for offset, payload in enumerate(payloads, first_offset)
    ]
