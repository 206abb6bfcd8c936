"""Secret scanning with structural validation.

Three regex rules detect credential assignments, access key ids and long hex strings. Beyond those, anything that
looks like base64 or hex is only a candidate: it is decoded, and reported only if the bytes parse as a private key or
a signed token. A vectorised prefilter first selects the few texts that contain a candidate. No shuffle is needed.
"""

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, transform

from touchline.llm.batches import map_text_batches
from touchline.llm.corpus import read_texts
from touchline.llm.key_formats import ParsedKey, is_jwt_header, parse_key

# Maps each kind to its pattern and the minimum length of the ``value`` capture group.
_REGEX_RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
REGEX_KINDS = tuple(_REGEX_RULES)

_BASE64_CHAR = r"[A-Za-z0-9+/_-]"
# A literal or escaped line break (as in JSON or source code), plus any indentation after it.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_PEM_KEY = re.compile(
    r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:(?!-----).)*)-----END \1-----",
    re.DOTALL,
)
_CIPHER_HEADERS = re.compile(
    r"\s*Proc-Type: *4,ENCRYPTED\s+DEK-Info: *[A-Z0-9-]+,(?:[0-9A-F]{16}){1,2}\s"
)
_JWT = re.compile(r"(?<![\w-])(e[wy][\w-]{10,})\.[\w-]*\.[\w-]{20,}", re.ASCII)
_BASE64 = re.compile(
    rf"(?:{_BASE64_CHAR}{{40,}}{_LINE_BREAK})+{_BASE64_CHAR}*={{0,2}}|{_BASE64_CHAR}{{40,}}={{0,2}}"
)
_BASE64_LINE = re.compile(rf"(?:{_LINE_BREAK})?({_BASE64_CHAR}+)(=*)")
_HEX = re.compile(r"[0-9A-Fa-f]{48,}")
_PREFILTER_PATTERN = r"(?i:passw|secret|token|api_?key)|AKIA|-----BEGIN|[A-Za-z0-9+/_-]{24}|\.[A-Za-z0-9_-]{20}"

_SECRETS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

Span = tuple[str, int, int]


def _decode_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Invalid characters are ignored."""
    encoded = "".join(re.findall(f"{_BASE64_CHAR}+", encoded))
    return base64.urlsafe_b64decode(
        encoded[: len(encoded) - (len(encoded) % 4 == 1)] + "=="
    )


def _detect_key(data: bytes) -> ParsedKey | None:
    """Detect a binary or PEM key in decoded bytes. Configuration files often encode PEM keys a second time."""
    pem_keys = [
        ParsedKey(kind, end) for kind, _, end in _find_pem_keys(data.decode("latin-1"))
    ]
    return pem_keys[-1] if pem_keys else parse_key(data)


def _find_pem_keys(text: str) -> Iterator[Span]:
    for match in _PEM_KEY.finditer(text):
        body = re.sub(_LINE_BREAK, "\n", match[2])
        if headers := _CIPHER_HEADERS.match(body):
            if (size := len(_decode_base64(body[headers.end() :]))) and size % 8 == 0:
                yield "encrypted_key", *match.span()
        elif key := parse_key(_decode_base64(body)):
            yield key.kind, *match.span()


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in _JWT.finditer(text):
        if is_jwt_header(_decode_base64(match[1])):
            yield "signed_token", *match.span()


def _find_base64_keys(text: str) -> Iterator[Span]:
    """Find single-line or wrapped base64 keys without PEM markers. The parsed key size determines the last line."""
    for match in _BASE64.finditer(text):
        lines = list(_BASE64_LINE.finditer(text, *match.span()))
        while lines and (
            key := _detect_key(_decode_base64("".join(line[1] for line in lines)))
        ):
            last_index = int(
                np.searchsorted(
                    np.cumsum([len(line[1]) for line in lines]) * 3 // 4, key.size
                )
            )
            yield key.kind, lines[0].start(1), lines[last_index].end()
            lines = lines[last_index + 1 :]


def _find_hex_keys(text: str) -> Iterator[Span]:
    for match in _HEX.finditer(text):
        if key := _detect_key(bytes.fromhex(match[0][: len(match[0]) // 2 * 2])):
            yield key.kind, match.start(), match.start() + 2 * key.size


def _scan_text(text: str) -> list[Span]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in _REGEX_RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match["value"]) >= min_length
    ]
    is_covered = np.zeros(len(text), bool)
    for detector in (
        _find_pem_keys,
        _find_signed_tokens,
        _find_base64_keys,
        _find_hex_keys,
    ):
        for kind, start, end in detector(text):
            if not is_covered[start]:
                is_covered[start:end] = True
                spans.append((kind, start, end))
    return sorted(spans, key=lambda span: span[1])


def _scan_batch(texts: pa.Array) -> pa.Array:
    spans = [[]] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        spans[row] = _scan_text(texts[row].as_py().decode(errors="replace"))
    return pa.array(spans, _SECRETS_TYPE)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding, in code points, end exclusive.

    The regex kinds are ``assign`` (a password, secret, token or API key set to six or more characters), ``access``
    (an ``AKIA`` key id) and ``hex`` (24 or more lowercase hex digits), each with leftmost, non-overlapping matches.
    The validated kinds are ``rsa_key``, ``dsa_key``, ``ec_key``, ``private_key``, ``encrypted_key``, ``ssh_key`` and
    ``signed_token``. They may overlap regex findings but never replace them. Findings are sorted by start, with ties
    in the order listed here. Null or empty text has no findings. Only the ``text`` column is read.
    """
    return docs.withColumn(
        "secrets", map_text_batches(_scan_batch, _SECRETS_TYPE, "text")
    )


def _filter_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per regex kind, a digest of those spans, and the spans of all findings."""
    return find_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in REGEX_KINDS
        ),
        sha2(_format_spans(_filter_by_kind(*REGEX_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )
