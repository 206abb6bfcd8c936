"""Tests for secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest

from tests.llm.support import (
    assert_other_columns_unchanged,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from touchline.llm.key_formats import parse_key
from touchline.llm.secret_scan import REGEX_KINDS, find_secrets, secret_findings

RANDOM_BYTES = random.Random(1).randbytes


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else b"\x82" + len(body).to_bytes(2, "big")
        )
        + body
    )


def encode_ssh_strings(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encode_algorithm_identifier(object_id):
    return encode_der(0x30, encode_der(6, bytes.fromhex(object_id)))


def wrapped(data):
    return "\n".join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def armoured(data, label="PRIVATE KEY", headers=""):
    return f"-----BEGIN {label}-----\n{headers}{wrapped(data)}\n-----END {label}-----"


def token(header):
    parts = (json.dumps(header).encode(), b'{"sub":"nobody"}', RANDOM_BYTES(32))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


KEYS = {
    "rsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, RANDOM_BYTES(64)) for _ in range(8))
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, RANDOM_BYTES(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, RANDOM_BYTES(32)),
        encode_der(0xA0, encode_der(6, bytes.fromhex("2a8648ce3d030107"))),
    ),
    "private_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_algorithm_identifier("2b6570"),
        encode_der(4, encode_der(4, RANDOM_BYTES(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_algorithm_identifier("2a864886f70d01050d"),
        encode_der(4, RANDOM_BYTES(64)),
    ),
    "ssh_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(RANDOM_BYTES(51), b"same" * 34),
}
PUBLIC_KEY = encode_der(
    0x30, encode_algorithm_identifier("2b6570"), encode_der(3, RANDOM_BYTES(33))
)


def find_validated_secrets(spark, texts):
    rows = find_secrets(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [
            (s.kind, row.text[s.start : s.end])
            for s in row.secrets
            if s.kind not in REGEX_KINDS
        ]
        for row in rows
    ]


@pytest.mark.parametrize("kind", KEYS)
def test_parse_key_accepts_only_complete_keys(kind):
    assert parse_key(KEYS[kind] + b"more") == (kind, len(KEYS[kind]))
    assert not any(parse_key(KEYS[kind][:size]) for size in range(len(KEYS[kind])))


def test_parse_key_rejects_random_bytes():
    assert not any(
        parse_key(encode_der(0x30, RANDOM_BYTES(size % 200))) for size in range(20_000)
    )


def test_detects_keys_and_tokens_in_all_encodings_with_exact_offsets(spark):
    encoders = [
        armoured,
        wrapped,
        bytes.hex,
        lambda key: key.hex().upper(),
        lambda key: base64.urlsafe_b64encode(key).decode().rstrip("="),
        lambda key: armoured(key).replace("\n", "\\n"),
        lambda key: armoured(key).replace("\n", "\r\n    "),
        lambda key: base64.b64encode(armoured(key).encode()).decode(),
    ]
    cases = [(kind, encode(key)) for kind, key in KEYS.items() for encode in encoders]
    encryption_headers = (
        f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0F' * 16}\n\n"
    )
    cases += [
        (
            "encrypted_key",
            armoured(RANDOM_BYTES(160), "RSA PRIVATE KEY", encryption_headers),
        )
    ]
    cases += [("signed_token", token({"alg": "HS256"}))]
    assert find_validated_secrets(
        spark, [f"é\U0001f3c6 {secret}\nand so on" for _, secret in cases]
    ) == [[case] for case in cases]


def test_validation_rejects_false_positives(spark):
    texts = [
        armoured(RANDOM_BYTES(300)),
        armoured(KEYS["rsa_key"][:-20]),
        armoured(PUBLIC_KEY, "PUBLIC KEY"),
        wrapped(RANDOM_BYTES(3000)),
        RANDOM_BYTES(200).hex(),
        token({"typ": "JWT"}),
        token({"alg": "none"}),
        "eyJub3QganNvbiBhdCBhbGw.eyJ9." + "x" * 30,
        "-----BEGIN PRIVATE KEY-----" * 5000 + "A" * 300_000 + " ey-" * 50_000,
    ]
    assert find_validated_secrets(spark, texts) == [[]] * len(texts)


def reference_regex_findings(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m
            for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = sorted(
        (m.start(), rank, kind, m.end())
        for rank, kind in enumerate(matches)
        for m in matches[kind]
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *map(len, matches.values()),
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def test_report_matches_reference_regex_findings(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "PassWord",
        "token=",
        "API_KEY",
        "apikey",
        "ſecret",
        "passwd",
        ": ",
        "=",
        '"',
        " ",
        "é\U0001f3c6",
        "xyz",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "0123456789ab", "c"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(200))))
        for doc_id in range(300)
    ] + edge_case_rows()
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, *reference_regex_findings(text or "")) for doc_id, text in rows
    ]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_same_rows(secret_findings(spark, str(tmp_path)), expected)


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    result = find_secrets(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).toArrow()
    assert result["secrets"].to_pylist() == [[]] * len(edge_case_rows())
    assert_other_columns_unchanged(result, "secrets")
    assert find_secrets(documents(spark, [])).collect() == []
