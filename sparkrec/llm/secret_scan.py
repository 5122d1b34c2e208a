"""Find credentials in texts: assigned passwords, access ids, hex strings, private keys and signed tokens.

Plain patterns report three kinds: ``assign`` (a password, token or key being
set to a value of 8 characters or more), ``access`` (cloud access ids of 16 or
more) and ``hex`` (32 or more lower-case hex digits). Encoded strings are only
reported once their structure is confirmed: ``key`` for base64 or hex that
decodes to a private key whose nested lengths add up, ``token`` for a signed
token whose header decodes to JSON that names an algorithm. Random base64, such
as an embedded picture, is not reported. Keys may be wrapped over lines, with
escaped line breaks, quotes or comment signs between them.

A null or empty text has no spans. Offsets count code points.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.corpus import prepare_session, read_corpus
from sparkrec.llm.words import Texts, find_words, text_pieces

PATTERN_KINDS = ["assign", "access", "hex"]
KINDS = [*PATTERN_KINDS, "key", "token"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([^-]*(?:-(?!----)[^-]*)*)-----END [A-Z ]*PRIVATE KEY-----")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
# What stands between the lines of an encoded key: line breaks, also written as backslash-n, quotes and comment signs.
BETWEEN = re.compile(r"""(?:\\+(?:[nr]|u003d)|[\s"'`,;:#*>|%!.()\\]|//+(?=[ \t])|--+(?=[ \t])|\+(?=\s*["'`\r\n])|(?<=["'`] )\+)+""")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# Signs before each line that could also be base64: comments without a space, and lines of a diff.
LINE_SIGNS = ["", "//", "+", "-"]
OPENSSH = b"openssh-key-v1\0"
# A dotted segment and, looking ahead, the two after it.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]+)(?=(\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*))")

HEADER = re.compile(r'\{\s*"')

# Shortest run of unbroken characters that can hold a span without ':' or '='.
LONG_RUN = 16
_RUN = np.zeros(256, dtype=bool)
_RUN[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-.")] = True

INTEGER, OCTETS, SEQUENCE = 0x02, 0x04, 0x30

SPANS = "array<struct<kind:string,start:int,end:int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Split DER data into (tag, content) items, or None if the lengths don't add up to the data."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 0x80:
            width = size - 0x80
            if width > 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        elif size == 0x80:
            return None
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether decoded bytes hold an RSA, DSA, EC, wrapped (PKCS 8) or OpenSSH private key."""
    if data.startswith(OPENSSH):
        at, fields = 15, 0
        while fields < 3 and at + 4 <= len(data):
            at, fields = at + 4 + int.from_bytes(data[at : at + 4], "big"), fields + 1
        return fields == 3 and at + 4 <= len(data)
    if data[:1] != b"\x30":
        return False
    outer = der_items(data)
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        return der_items(inner[1][1]) is not None
    if tags[:2] == [INTEGER, OCTETS]:
        return inner[0][1] == b"\x01"
    return len(tags) in (6, 9) and set(tags) == {INTEGER}


def decode64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with or without padding; bytes that are no base64 give an empty result."""
    text = re.sub(r"\s", "", text).rstrip("=").translate({45: "+", 95: "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_pem_key(body: str) -> bool:
    """Whether the text between the BEGIN and END lines decodes to a private key."""
    lines = [x for x in BETWEEN.split(body) if x]
    return any(is_private_key(decode64("".join(x[len(sign) :] for x in lines))) for sign in LINE_SIGNS if all(x.startswith(sign) for x in lines))


def key_size(head: bytes) -> int:
    """The size in bytes that the first bytes of a DER private key state, or 0 if no such key starts like this.

    Every such key is a sequence of under 64 KB that begins with a version number of one byte.
    """
    if len(head) < 7 or head[0] != SEQUENCE:
        return 0
    width = max(head[1] - 0x80, 0)
    if head[1] == 0x80 or width > 2 or head[2 + width : 4 + width] != bytes([INTEGER, 1]):
        return 0
    return 2 + width + (int.from_bytes(head[2 : 2 + width], "big") if width else head[1])


def key_span(text: str, first: re.Match) -> tuple[int, int] | None:
    """The span of a private key that starts with the matched line and may go on over the next ones."""
    start = first.start()
    if text[start] in "nr" and text[max(start - 1, 0)] == "\\":  # the end of an escaped line break
        start += 1
    encoded = text[start : first.end()]
    for sign in LINE_SIGNS:
        if not encoded.startswith(sign):
            continue
        body, end = encoded[len(sign) :], first.end()
        hexed = re.fullmatch(r"[0-9a-fA-F]+", body) and body.startswith("30")
        head = bytes.fromhex(body[:24]) if hexed else decode64(body[:24])
        if size := key_size(head):
            wanted = size * 2 if hexed else -(-size * 4 // 3)
            if wanted > len(text) - start:
                continue
        elif head.startswith(OPENSSH):
            wanted = None
        else:
            continue
        lines, length = [body], len(body)
        while length < wanted if wanted else len(lines[-1]) == len(body):
            gap = BETWEEN.match(text, end)
            line = LINE.match(text, gap.end()) if gap else None
            if not line or not line[0].startswith(sign) or (not wanted and len(line[0]) > len(encoded)):
                break
            lines.append(line[0][len(sign) :])
            length, end = length + len(lines[-1]), line.end()
        whole = "".join(lines)
        if hexed and not re.fullmatch(r"(?:[0-9a-fA-F]{2})+", whole):
            continue
        if is_private_key(bytes.fromhex(whole) if hexed else decode64(whole)):
            return start + len(sign), end
    return None


def is_token_header(segment: str) -> bool:
    """Whether the first segment of a dotted token is a JSON header that names its algorithm."""
    try:
        header = json.loads(decode64(segment))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def ends_with_object(text: str, start: int) -> bool:
    """Whether a JSON object reaches from ``start`` to the end of the text.

    Parses ever longer stretches, so a false start costs no more than the part that looks right.
    """
    length = 256
    while True:
        stretch = text[start : start + length]
        try:
            json.loads(stretch)
            return start + length >= len(text)
        except json.JSONDecodeError as error:
            cut_off = error.msg.startswith("Unterminated string") or error.pos > len(stretch) - 12
            if start + length >= len(text) or not cut_off or error.msg == "Extra data":
                return False
        except RecursionError:
            return False
        length *= 2


def header_start(segment: str) -> int | None:
    """Where in a dotted token's first segment its header begins; other characters may stand before it."""
    starts = []
    for shift in range(4):
        # Four characters hold three bytes, so each shift shows the headers that begin at every fourth character.
        decoded = decode64(segment[shift:]).decode("latin-1")
        starts += [(shift + m.start() // 3 * 4, m.start(), decoded) for m in HEADER.finditer(decoded) if m.start() % 3 == 0]
    for start, at, decoded in sorted(starts, key=lambda x: x[0]):
        if ends_with_object(decoded, at) and is_token_header(segment[start:]):
            return start
    return None


def token_spans(text: str) -> list[tuple[int, int]]:
    """Signed tokens; each starts where the first header of its segment can be read."""
    spans: list[tuple[int, int]] = []
    for m in TOKEN.finditer(text):
        if spans and m.start() < spans[-1][1]:
            continue
        start = header_start(m[1])
        if start is not None:
            spans.append((m.start() + start, m.end(2)))
    return spans


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text, by start, then in the order of ``KINDS``."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    keys = [m.span() for m in PEM.finditer(text) if is_pem_key(m[1])]
    found += [("key", *span) for span in keys]
    behind = 0
    for m in ENCODED.finditer(text):
        while keys and keys[0][1] <= m.start():
            keys.pop(0)
        if m.start() >= behind and not (keys and keys[0][0] <= m.start()) and (span := key_span(text, m)):
            found.append(("key", *span))
            behind = span[1]
    found += [("token", *span) for span in token_spans(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _may_hold(texts: Texts) -> np.ndarray:
    """Texts that can hold a span: those with ':' or '=', or with a long unbroken run."""
    runs = find_words(texts, _RUN)
    long = np.zeros(len(texts), dtype=bool)
    long[runs.text_of[runs.ends - runs.starts >= LONG_RUN]] = True
    return long | (texts.count((texts.data == 58) | (texts.data == 61)) > 0)


def _spans_of_batch(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[list[tuple[str, int, int]]]]]:
    for piece, texts in text_pieces(batch, column):
        spans: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        text = piece.column(column)
        for i in np.flatnonzero(_may_hold(texts)):
            spans[i] = find_spans(text[i].as_py())
        yield piece, spans


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``spans``, an array of (kind, start, end)."""
    prepare_session(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, spans in _spans_of_batch(batch, "text"):
                rows = [[{"kind": k, "start": a, "end": b} for k, a, b in x] for x in spans]
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(rows, SPAN_TYPE)], names=["id", "spans"])

    slim = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return slim.mapInArrow(run, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_column)


def masked(text: str, spans: list[tuple[str, int, int]], mask: str) -> str:
    """The text with each stretch of overlapping spans replaced by ``mask``."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same rows and columns with every credential in the text replaced by ``mask``; null texts stay null."""
    prepare_session(docs.sparkSession)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [f"c{i}" for i in range(batch.num_columns)]
            batch = pa.RecordBatch.from_arrays(batch.columns, names=names)
            for piece, spans in _spans_of_batch(batch, names[at]):
                if any(spans):
                    texts = [masked(t, s, mask) if s else t for t, s in zip(piece.column(at).to_pylist(), spans)]
                    columns = [pa.array(texts, piece.schema.types[at]) if i == at else c for i, c in enumerate(piece.columns)]
                    piece = pa.RecordBatch.from_arrays(columns, names=names)
                yield pa.RecordBatch.from_arrays(piece.columns, names=docs_columns)

    docs_columns = docs.columns
    return docs.mapInArrow(run, docs.schema)


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def joined_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts of the plain patterns, a digest of their spans, and all spans."""
    found = scan(read_corpus(spark, data_dir))
    counts = [F.size(of_kinds(F.col("spans"), [k])).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(of_kinds(F.col("spans"), PATTERN_KINDS)), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )
