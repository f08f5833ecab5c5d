"""Secret scans with structural confirmation.

Plain patterns find assignments to secret-looking names, access key ids and long
hex runs. Keys and tokens that are encoded are found by what they contain:
candidates are decoded from base64 or hex, and reported only if the bytes parse
as a key, with nested lengths that fit exactly, or as the header and claims of
a signed token.

=========  ==============================================================
kind       confirmed by
=========  ==============================================================
assign     the pattern, with a value of 8 or more characters
access     the pattern, with 16 or more characters
hex        the pattern, with 32 or more characters
key        DER private key (PKCS #1, PKCS #8 or SEC 1), base64 or hex
ssh        OpenSSH private key container, base64 or hex
token      signed JSON web token: a header with ``alg``, JSON claims
=========  ==============================================================
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "key", "ssh", "token")
BASE_KINDS = KINDS[:3]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
NAMES = re.compile(r"passw|secret|token|api_?key", re.ASCII | re.IGNORECASE)
# A greedy run is as long as it can be, so asking for the least length here equals dropping short runs later.
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Where an encoded key may start: the first characters fix the first byte of a DER key, or the magic of OpenSSH.
BASE64_START = re.compile(r"(?:M[A-P]|b3Bl)(?=[A-Za-z0-9+/]{30})")
HEX_START = re.compile(r"(?:30|6[Ff]70656[Ee])(?=[0-9A-Fa-f]{30})")
#: Between two lines of an encoding: a line end, which JSON writes as a backslash and a letter, and indentation.
LINE_END = r"(?:[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*)?"
BASE64_LINE = re.compile(LINE_END + r"([A-Za-z0-9+/]+)")
HEX_LINE = re.compile(LINE_END + r"([0-9A-Fa-f]+)")
PADDING = re.compile(r"={0,2}")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]{8,})\.(eyJ[A-Za-z0-9_-]*)\.[A-Za-z0-9_-]{16,}")
OPENSSH = b"openssh-key-v1\0"
SEQUENCE, INTEGER, OCTETS = 0x30, 0x02, 0x04
#: An RSA key has nine numbers and may list further primes; other keys have fewer parts.
MOST_ITEMS = 10


class Encoding:
    """The lines of base64 (6 ``bits`` a character) or hex (4) from a place in a text on, as one row of characters.

    Keys are checked by jumping from one length field to the next, so only the fields are decoded, and
    text that is full of possible starts takes linear time.
    """

    def __init__(self, text: str, at: int, line: re.Pattern, bits: int):
        self.bits, self.places, self.before, parts = bits, [], [0], []
        while m := line.match(text, at):
            parts.append(m[1])
            self.places.append(m.start(1))
            self.before.append(self.before[-1] + len(m[1]))
            at = m.end()
        self.chars, self.end, self.first = "".join(parts), at, 0

    def start_at(self, place: int) -> bool:
        """Count bytes from this place of the text; False if it isn't one of the characters."""
        k = bisect_right(self.places, place) - 1
        self.first = self.before[k] + place - self.places[k]
        return self.first < self.before[k + 1]

    @property
    def size(self) -> int:
        return (len(self.chars) - self.first) * self.bits // 8

    def place_after(self, size: int) -> int:
        """Where in the text the first ``size`` bytes end."""
        last = self.first - (-8 * size // self.bits) - 1
        k = bisect_right(self.before, last) - 1
        return self.places[k] + last - self.before[k] + 1

    def __getitem__(self, span: slice) -> bytes:
        if self.bits == 4:
            return bytes.fromhex(self.chars[self.first + 2 * span.start:self.first + 2 * min(span.stop, self.size)])
        skipped = span.start // 3
        part = self.chars[self.first + 4 * skipped:self.first + 4 * -(-span.stop // 3)]
        whole = base64.b64decode(part[:-1] if len(part) % 4 == 1 else part + "=" * (-len(part) % 4))
        return whole[span.start - 3 * skipped:span.stop - 3 * skipped]

    def number(self, at: int, width: int) -> int:
        return int.from_bytes(self[at:at + width], "big")


def der_item(data: Encoding, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``; None if it doesn't fit before ``end``."""
    head = data[at:min(at + 6, end)]
    if len(head) < 2:
        return None
    width = head[1] & 0x7F if head[1] >= 0x80 else 0
    if head[1] == 0x80 or width > 4 or len(head) < 2 + width:
        return None
    start = at + 2 + width
    stop = start + (int.from_bytes(head[2:2 + width], "big") if width else head[1])
    return (head[0], start, stop) if stop <= end else None


def der_items(data: Encoding, at: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill ``at`` to ``end`` exactly; empty if they don't, or if there are more than any key has."""
    items = []
    while at < end:
        item = der_item(data, at, end)
        if not item or len(items) == MOST_ITEMS:
            return []
        items.append(item)
        at = item[2]
    return items


def private_key(data: Encoding) -> int:
    """Bytes of the DER private key that starts ``data``: one sequence of a version and what its kind requires. 0 if there is none."""
    outer = der_item(data, 0, data.size)
    if not outer or outer[0] != SEQUENCE or data[outer[1]:outer[1] + 2] != b"\2\1":
        return 0
    items = der_items(data, outer[1], outer[2])
    version = data.number(outer[1] + 2, 1)
    if len(items) < 2 or version > 1:
        return 0
    tags = [tag for tag, _, _ in items]
    if (tags[:9] == [INTEGER] * 9 or tags[1:3] == [SEQUENCE, OCTETS] and der_items(data, *items[1][1:])
            or version == 1 and tags[1] == OCTETS and items[1][2] - items[1][1] >= 16):
        return outer[2]
    return 0


def openssh_key(data: Encoding) -> int:
    """Bytes of the OpenSSH container that starts ``data``, 0 if there is no whole one.

    It has a magic, then names, keys and the private block with their lengths.
    """
    at, size = len(OPENSSH), data.size
    for _ in range(3):
        at += 4 + data.number(at, 4)
        if at + 4 > size:
            return 0
    keys = data.number(at, 4)
    at += 4
    if not 1 <= keys <= 16:
        return 0
    for _ in range(keys + 1):
        length = data.number(at, 4) if at + 4 <= size else 0
        at += 4 + length
        if not length or at > size:
            return 0
    return at


def encoded_keys(text: str, start: re.Pattern, line: re.Pattern, bits: int) -> Iterator[tuple[int, int, str]]:
    """``(start, end, kind)`` of private keys in base64 (6 ``bits`` a character) or hex (4).

    A key says how long it is, so whatever follows, such as another key, is searched in turn.
    """
    at, data = 0, None
    while m := start.search(text, at):
        at = m.start() + 1
        if data is None or m.start() >= data.end or not data.start_at(m.start()):
            data = Encoding(text, m.start(), line, bits)
        ssh = data[0:len(OPENSSH)] == OPENSSH
        if size := openssh_key(data) if ssh else private_key(data):
            at = data.place_after(size)
            if bits == 6:
                at = PADDING.match(text, at).end()
            yield m.start(), at, "ssh" if ssh else "key"


def decoded(text: str) -> bytes:
    """Base64 without regard to line ends and missing padding; empty if it isn't base64."""
    text = re.sub(r"\s", "", text).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if re.search("[-_]", text) else None)
    except (binascii.Error, ValueError):
        return b""


def json_object(part: str) -> dict | None:
    try:
        found = json.loads(decoded(part))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def secret_spans(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret in code points, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    found = []
    if NAMES.search(text):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    found += encoded_keys(text, HEX_START, HEX_LINE, 4)
    found += encoded_keys(text, BASE64_START, BASE64_LINE, 6)
    if "eyJ" in text:
        for m in SIGNED.finditer(text):
            header = json_object(m[1])
            if header and isinstance(header.get("alg"), str) and json_object(m[2]) is not None:
                found.append((*m.span(), "token"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def masked(text: str | None, spans: list[tuple[int, int, str]], mask: str = "[SECRET]") -> str | None:
    """``text`` with each covered stretch replaced; overlapping spans give one mask."""
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def find_secrets(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id, secrets)`` per row; secrets is an array of (start, end, kind), empty for null or clean texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({id_col: pdf[id_col], "secrets": [
                [{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(t)] for t in pdf["text"]]})

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, "text").mapInPandas(
        run, f"`{id_col}` {kind}, secrets array<struct<start: long, end: long, kind: string>>")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` masked; all rows and columns stay."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: masked(t, secret_spans(t), mask), na_action="ignore")

    return docs.withColumn("text", clean("text"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts, places, and a digest of what the plain patterns find."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    spans = find_secrets(docs)

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return spans.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"),
                        *[count(k).alias(f"n_{k}") for k in KINDS[3:]])
