"""Avro binary encoding of flat records as built-in expressions, so it needs neither Python nor a plug-in."""

import json
import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    encode,
    floor,
    greatest,
    isnan,
    lit,
    log2,
    lpad,
    octet_length,
    reverse,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StructField, StructType


def _encode_byte(number: Column) -> Column:
    return substring(lit(bytes(range(256))), (number + 1).cast("int"), 1)


def _encode_varint(number: Column, max_bytes: int) -> Column:
    """An unsigned number in groups of seven bits, lowest first, the top bit saying that more follow."""

    def byte(index: int, more: bool) -> Column:
        bits = shiftrightunsigned(number, 7 * index).bitwiseAND(0x7F)
        return _encode_byte(bits + 0x80 if more else bits)

    encoded = byte(max_bytes - 1, more=False)
    for index in reversed(range(max_bytes - 1)):
        is_last = shiftrightunsigned(number, 7 * (index + 1)) == 0
        encoded = when(is_last, byte(index, more=False)).otherwise(
            concat(byte(index, more=True), encoded)
        )
    return encoded


def _encode_long(value: Column) -> Column:
    number = value.cast("long")
    return _encode_varint(
        shiftleft(number, 1).bitwiseXOR(shiftright(number, 63)), max_bytes=10
    )


def _encode_string(value: Column) -> Column:
    return concat(
        _encode_varint(octet_length(value).cast("long") * 2, max_bytes=5),
        value.cast("binary"),
    )


def _double_to_bits(value: Column) -> Column:
    """The IEEE 754 bits of a double. Scaling by powers of two is exact, so they can be had by arithmetic."""
    size = F.abs(value)
    guess = floor(log2(greatest(size, lit(sys.float_info.min))) + 0.5)
    exponent = greatest(guess - (F.pow(2, guess) > size).cast("long"), lit(-1022))
    # The leading bit of a normal number's significand carries into the exponent and completes its bias.
    finite = shiftleft(exponent + 1022, 52) + (
        size / F.pow(2, exponent) * 2.0**52
    ).cast("long")
    unsigned = (
        when(size < math.inf, finite)
        .when(isnan(value), 0x7FF8 << 48)
        .otherwise(0x7FF0 << 48)
    )
    is_negative = (value < 0) | (F.pow(value, -1) < 0)
    return unsigned.bitwiseOR(shiftleft(is_negative.cast("long"), 63))


def _encode_double(value: Column) -> Column:
    big_endian = decode(
        unhex(lpad(F.hex(_double_to_bits(value)), 16, "0")), "ISO-8859-1"
    )
    return encode(reverse(big_endian), "ISO-8859-1")


def _encode_boolean(value: Column) -> Column:
    return _encode_byte(value.cast("int"))


_ENCODERS = {
    "string": _encode_string,
    "int": _encode_long,
    "long": _encode_long,
    "double": _encode_double,
    "boolean": _encode_boolean,
}


def _avro_type(field: StructField) -> str:
    return field.dataType.simpleString().replace("bigint", "long")


def build_avro_schema(payload: StructType, name: str = "Record") -> str:
    """The writer schema that consumers need in order to read what ``framed_avro`` writes."""
    fields = [{"name": field.name, "type": _avro_type(field)} for field in payload]
    return json.dumps({"type": "record", "name": name, "fields": fields})


def to_confluent_avro(payload: StructType, schema_id: int) -> Column:
    """A zero byte, the big-endian schema id and the payload's columns, none of which may be null."""
    header = lit(b"\x00" + schema_id.to_bytes(4, "big"))
    return concat(
        header, *(_ENCODERS[_avro_type(field)](col(field.name)) for field in payload)
    )
