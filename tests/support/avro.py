"""A scalar Avro codec for flat records, used as a reference for the vectorised implementation."""

import io
import json
import struct

from touchline.schemas import BET, MATCH_EVENT

_STRUCT_FORMATS = {"float": "<f", "double": "<d", "boolean": "?"}
_COMPATIBLE_TYPES = {
    "string": ["string"],
    "int": ["int"],
    "bigint": ["int", "long"],
    "double": ["int", "long", "float", "double"],
}


def schema_json(**fields):
    return json.dumps(
        {
            "type": "record",
            "name": "R",
            "fields": [{"name": n, "type": t} for n, t in fields.items()],
        }
    )


def encode(avro_type, value):
    if isinstance(avro_type, list):
        branch = next(
            index
            for index, branch_type in enumerate(avro_type)
            if (branch_type == "null") == (value is None)
        )
        return encode("long", branch) + encode(avro_type[branch], value)
    if avro_type == "null":
        return b""
    if avro_type in _STRUCT_FORMATS:
        return struct.pack(_STRUCT_FORMATS[avro_type], value)
    if avro_type in ("string", "bytes"):
        return encode("long", len(value.encode())) + value.encode()
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = b""
    while zigzag > 127:
        zigzag, encoded = zigzag // 128, encoded + bytes([zigzag % 128 + 128])
    return encoded + bytes([zigzag])


def encode_confluent_record(schema_id, fields, row):
    return (
        b"\x00"
        + schema_id.to_bytes(4, "big")
        + b"".join(encode(avro_type, row[name]) for name, avro_type in fields.items())
    )


def _read_bytes(buffer, size):
    if not 0 <= size <= len(buffer.getvalue()) - buffer.tell():
        raise EOFError
    return buffer.read(size)


def _read_value(avro_type, buffer):
    """Read one value and return ``(writer type, value)``, resolving unions to the encoded branch."""
    if isinstance(avro_type, list):
        branch = _read_value("long", buffer)[1]
        if not 0 <= branch < len(avro_type):
            raise EOFError
        return _read_value(avro_type[branch], buffer)
    if avro_type == "null":
        return avro_type, None
    if avro_type in _STRUCT_FORMATS:
        return (
            avro_type,
            struct.unpack(
                _STRUCT_FORMATS[avro_type],
                _read_bytes(buffer, struct.calcsize(_STRUCT_FORMATS[avro_type])),
            )[0],
        )
    if avro_type in ("string", "bytes"):
        return avro_type, _read_bytes(buffer, _read_value("long", buffer)[1]).decode(
            errors="replace"
        )
    zigzag, multiplier, byte = 0, 1, 128
    while byte >= 128:
        byte = _read_bytes(buffer, 1)[0]
        zigzag = zigzag + byte % 128 * multiplier
        multiplier = multiplier * 128
    return avro_type, -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2


def decode(topic, value, schemas):
    """Decode a Confluent-framed value into ``(status, row)``. The row is empty unless the status is ``ok``."""
    if value is None:
        return "null_value", {}
    if len(value) < 5 or value[0]:
        return "bad_frame", {}
    fields = json.loads(schemas.get(int.from_bytes(value[1:5], "big"), "{}")).get(
        "fields"
    )
    if fields is None or any(isinstance(field["type"], dict) for field in fields):
        return "unknown_schema", {}
    buffer = io.BytesIO(value[5:])
    try:
        decoded_fields = {
            field["name"]: _read_value(field["type"], buffer) for field in fields
        }
    except EOFError:
        return "bad_body", {}
    row = {}
    for field in BET if topic == "bets" else MATCH_EVENT:
        avro_type, field_value = decoded_fields.get(field.name, ("null", None))
        if avro_type not in _COMPATIBLE_TYPES[field.dataType.simpleString()]:
            return "bad_field", {}
        row[field.name] = float(field_value) if field.name == "stake" else field_value
    return "ok", row
