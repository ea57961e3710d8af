"""Secrets in whole texts: assigned values, access keys, hex runs, and decoded key material.

Base64 and hex candidates are decoded and reported only when their bytes have the structure
of a secret: a private key whose nested lengths add up, an OpenSSH key whose fields do, or a
signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches, read, ship_package, slices

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "key", "token")
_NAMES = ("passw", "secret", "token", "api")  # an assignment has one of them in any case
_ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_RUN = re.compile(r"[0-9a-fA-F]{64,}")
# 0x30 opens a key's outer sequence, which base64 writes as M and one of A-P.
_BASE64_KEY = re.compile(r"M[A-P](?=([A-Za-z0-9+/]{38}))")
_OPENSSH = re.compile(r"b3BlbnNzaC1rZXktdjE(?=[A-Za-z0-9+/])")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
# A line end inside base64, which may be escaped, as in JSON, or indented, as in YAML.
_LINE_END = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
_PADDING = re.compile(r"={0,2}")
# Three runs of base64url characters between dots. Each run is tried once, as a whole.
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})(?=(\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]+))")
_HEADER = re.compile(r"ey[ABI-L]")  # base64 of a brace, then a quote or a space
_OBJECT = re.compile(r'\{\s*"')
_JSON = json.JSONDecoder()
OPENSSH_MARK = b"openssh-key-v1\0"
LEAST_KEY = 32          # bytes of a private key in hex at least
LONGEST_NAME = 64       # letters of an algorithm's name at most, by the SSH protocol


def _decode(text: str) -> bytes:
    """Bytes of a base64 text in either alphabet, with or without padding and line ends."""
    text = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start, end) that the length-prefixed element at a place declares; None without a length."""
    if at + 2 > len(data):
        return None
    size, start = data[at + 1], at + 2
    if size >= 0x80:
        count = size & 0x7F
        if not 1 <= count <= 4 or start + count > len(data):
            return None
        size, start = int.from_bytes(data[start:start + count], "big"), start + count
    return data[at], start, start + size


def declared_end(data: bytes, start: int = 0) -> int:
    """Where the private key at a place ends by its first lengths; 0 if they aren't those of a key.

    A key is a sequence of a version, one byte long, and parts that fit in. This reads the
    first bytes only, so data may be cut off behind them.
    """
    outer = _header(data, start)
    version = outer and outer[0] == 0x30 and _header(data, outer[1])
    if not version or version[0] != 2 or version[2] - version[1] != 1 or data[version[1]:version[2]] > b"\3":
        return 0
    part = _header(data, version[2])
    return outer[2] if part and part[0] in (2, 4, 0x30) and part[2] <= outer[2] else 0


def private_key_end(data: bytes, start: int = 0) -> int:
    """Where the private key at a place ends; 0 if there is none. Its parts must fill it."""
    end = declared_end(data, start)
    if not 0 < end <= len(data):
        return 0
    at, tags = _header(data, start)[1], []
    while at < end:
        part = _header(data, at)
        if part is None or part[2] > end:
            return 0
        tags.append(part[0])
        if len(tags) == 3 and tuple(tags[1:]) not in {(2, 2), (0x30, 4), (4, 0xA0)}:
            return 0
        at = part[2]
    return end if len(tags) >= 3 else 0


def openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH private key that data starts with; 0 if there is none.

    The key is its mark, fields whose lengths fit, public keys and the private part. One that
    is cut off behind the first fields takes all of the data.
    """
    at = len(OPENSSH_MARK)
    if data[:at] != OPENSSH_MARK or int.from_bytes(data[at:at + 4], "big") > LONGEST_NAME:
        return 0
    for _ in range(3):  # cipher, key derivation, its options
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        if at + 4 > len(data):
            return 0
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    if not 1 <= keys <= 64:
        return 0
    for _ in range(keys + 1):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
    return min(at, len(data))


def _joined(text: str, start: int, most: int) -> tuple[str, int]:
    """Up to ``most`` base64 characters from a place on, without line ends, and where they end."""
    parts, at = [], start
    while most > 0:
        gap = _LINE_END.match(text, at)
        begin = gap.end() if gap else at
        line = _LINE.match(text, begin, begin + most)
        if not line:
            break
        parts.append(line[0])
        at = line.end()
        most -= len(line[0])
    return "".join(parts), at


def _openssh_end(text: str, start: int) -> int:
    """Where the OpenSSH key ends whose base64 begins at a place; 0 if there is none.

    Reads on, further each time, only while the fields read so far are those of a key.
    """
    most = 4096
    while True:
        key, _ = _joined(text, start, most)
        data = _decode(key[:len(key) - (len(key) % 4 == 1)])
        size = openssh_size(data)
        if size < len(data) or len(key) < most:
            return size and _joined(text, start, -(-size * 4 // 3))[1]
        most *= 4


def _base64_keys(text: str) -> list[tuple[int, int]]:
    """Spans of the private keys in base64; each ends with its structure."""
    spans, at = [], 0
    for m in _BASE64_KEY.finditer(text):
        size = declared_end(_decode(m[0] + m[1])) if m.start() >= at else 0
        if size:
            key, end = _joined(text, m.start(), -(-size * 4 // 3))
            if private_key_end(_decode(key)):
                at = _PADDING.match(text, end).end()
                spans.append((m.start(), at))
    at = 0
    for m in _OPENSSH.finditer(text):
        end = _openssh_end(text, m.start()) if m.start() >= at else 0
        if end:
            at = _PADDING.match(text, end).end()
            spans.append((m.start(), at))
    return spans


def _hex_keys(text: str) -> list[tuple[int, int]]:
    """Spans of the private keys in hex, wherever they start in a run of hex digits."""
    spans = []
    for m in _HEX_RUN.finditer(text):
        found = []
        for odd in (0, 1):
            data = bytes.fromhex(m[0][odd:len(m[0]) - (len(m[0]) - odd) % 2])
            at = data.find(b"\x30")
            while at >= 0:
                end = private_key_end(data, at)
                if end - at >= LEAST_KEY:
                    found.append((m.start() + odd + 2 * at, m.start() + odd + 2 * end))
                at = data.find(b"\x30", max(at + 1, end))
        for start, end in sorted(found):
            if not spans or start >= spans[-1][1]:
                spans.append((start, end))
    return spans


def is_signed_token(text: str) -> bool:
    """Whether the part before the first dot is a JSON header that names an algorithm."""
    try:
        header = json.loads(_decode(text.split(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _header_start(run: str) -> int | None:
    """Where in a run of base64url characters the header of a signed token starts that ends with it."""
    found = []
    for shift in range(4):
        data = _decode(run[shift:]).decode("latin-1")
        for m in _OBJECT.finditer(data):
            start = shift + m.start() // 3 * 4
            if m.start() % 3 or not run.startswith("ey", start) or len(run) - start < 10:
                continue
            try:
                _, end = _JSON.raw_decode(data, m.start())
            except (ValueError, RecursionError):
                continue
            if not data[end:].strip() and is_signed_token(run[start:]):
                found.append(start)
                break
    return min(found, default=None)


def _signed_tokens(text: str) -> list[tuple[int, int]]:
    """Spans of the signed tokens: a header that names its algorithm, and two more parts."""
    spans, at = [], 0
    for m in _SIGNED.finditer(text) if _HEADER.search(text) else ():
        start = _header_start(m[1]) if m.start() >= at and _HEADER.search(m[1]) else None
        if start is not None:
            at = m.end(2)
            spans.append((m.start() + start, at))
    return spans


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, in order of start and then of ``KINDS``.

    Positions count code points, the end is exclusive. Spans of one kind don't overlap,
    those of different kinds may. The time is about proportional to the length of the text.
    """
    found = []
    lowered = text.lower()
    if any(name in lowered for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    found += [(*span, "key") for span in _base64_keys(text) + _hex_keys(text)]
    found += [(*span, "token") for span in _signed_tokens(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every document; ``spans`` is an array of (start, end, kind).

    A null text counts as empty and has none. No shuffle. Repeated rows are scanned alike,
    an empty table gives no rows, and other columns are not read.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def run(batches):
        for batch in slices(batches, "text"):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in find_secrets(t or "")]
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, spans)], ["doc_id", "spans"])

    narrow = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_batches(narrow, run, "doc_id bigint, spans array<struct<start:bigint,end:bigint,kind:string>>")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the secrets of all documents."""
    found = secret_spans(read(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(of(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with each run of characters that secrets cover replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in find_secrets(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced, and ``n_chars`` counted anew where it exists.

    A null text stays null.
    """
    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(redact, na_action="ignore")

    ship_package(docs.sparkSession)
    changed = docs.withColumn("text", clean("text"))
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else changed
