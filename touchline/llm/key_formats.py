"""Structural validation of decoded private keys and signed JWT headers."""

import json
import re
from typing import NamedTuple

# One-letter codes for the DER tags in private keys: integer, octet string, OID, sequence, context-specific.
_DER_TAGS = {
    0x02: "i",
    0x04: "o",
    0x06: "d",
    0x30: "s",
    0xA0: "x",
    0xA1: "x",
    0x81: "x",
}
# The fields of the outer sequence in PKCS #1, OpenSSL's DSA format, SEC 1, PKCS #8 and encrypted PKCS #8.
_DER_LAYOUTS = {
    "rsa_key": "i{9}s?",
    "dsa_key": "i{6}",
    "ec_key": "iox{0,2}",
    "private_key": "isox{0,2}",
    "encrypted_key": "so",
}
# Password-based encryption OIDs start with 1.2.840.113549.1.5 or 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_MIN_SECRET_BYTES = 16
_OPENSSH_MAGIC = b"openssh-key-v1\x00"


class ParsedKey(NamedTuple):
    """The type and size in bytes of a private key found at the start of a buffer."""

    kind: str
    size: int


class _MalformedKeyError(ValueError):
    """Raised when a field's length exceeds the available data."""


def _split_bytes(data: bytes, size: int) -> tuple[bytes, bytes]:
    if size > len(data):
        raise _MalformedKeyError
    return data[:size], data[size:]


def _read_der_value(data: bytes) -> tuple[str, bytes, bytes]:
    """Read the first DER value and return its tag code, its content and the remaining bytes."""
    (tag, length), rest = _split_bytes(data, 2)
    if length & 0x80:
        length_bytes, rest = _split_bytes(rest, length & 0x7F)
        length = int.from_bytes(length_bytes, "big")
    return _DER_TAGS.get(tag, "?"), *_split_bytes(rest, length)


def _parse_der_key(data: bytes) -> ParsedKey | None:
    outer_tag, body, trailing = _read_der_value(data)
    tags, fields = "", []
    while outer_tag == "s" and body and len(fields) <= 10:
        field_tag, content, body = _read_der_value(body)
        tags += field_tag
        fields.append(content)
    kind = next(
        (kind for kind, layout in _DER_LAYOUTS.items() if re.fullmatch(layout, tags)),
        None,
    )
    if kind is None or max(map(len, fields)) < _MIN_SECRET_BYTES:
        return None
    if tags[0] == "i" and fields[0] not in (b"\x00", b"\x01"):
        return None
    if kind in ("private_key", "encrypted_key"):
        field_tag, algorithm, _ = _read_der_value(fields[tags.index("s")])
        if field_tag != "d" or (
            kind == "encrypted_key" and not algorithm.startswith(_PASSWORD_SCHEMES)
        ):
            return None
    return ParsedKey(kind, len(data) - len(trailing))


def _skip_strings(data: bytes, count: int) -> tuple[bytes, bytes]:
    """Read ``count`` strings with 32-bit length prefixes and return the last string and the remaining bytes."""
    for _ in range(count):
        length_bytes, data = _split_bytes(data, 4)
        value, data = _split_bytes(data, int.from_bytes(length_bytes, "big"))
    return value, data


def _parse_openssh_key(data: bytes) -> ParsedKey | None:
    """Parse an OpenSSH key: cipher, KDF name and options, key count, public key and private section."""
    cipher, rest = _skip_strings(data[len(_OPENSSH_MAGIC) :], 1)
    key_count, rest = _split_bytes(_skip_strings(rest, 2)[1], 4)
    private, trailing = _skip_strings(rest, 2)
    checkints_valid = cipher != b"none" or private[:4] == private[4:8]
    is_valid = (
        int.from_bytes(key_count, "big") == 1
        and len(private) >= _MIN_SECRET_BYTES
        and checkints_valid
    )
    return ParsedKey("ssh_key", len(data) - len(trailing)) if is_valid else None


def parse_key(data: bytes) -> ParsedKey | None:
    """Parse the private key at the start of ``data``. Return ``None`` for malformed data and public keys."""
    try:
        return (
            _parse_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _parse_der_key(data)
        )
    except _MalformedKeyError:
        return None


def is_jwt_header(header: bytes) -> bool:
    """Return whether the bytes look like a signed JWT header: a JSON object that specifies a signing algorithm."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and algorithm.lower() not in ("", "none")
