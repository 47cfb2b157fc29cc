"""Finding credentials in texts: by pattern, and by decoding what looks like a key.

Patterns report assignments (``assign``), access key ids (``access``) and long hex runs
(``hex``). Longer base64 and hex runs are decoded, and reported when the bytes have the
structure of a credential: a token with a signed JSON header (``jwt``), or a key whose
nested lengths add up (``key``).
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "jwt", "key")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = ("passw", "secret", "token", "key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_JWT = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# How the version number at the start of a private key looks in base64 and in hex, after a length of one to three bytes; and
# the first bytes of an OpenSSH key.
_KEY_START = re.compile(
    r"M[A-H][AEIMQUYcgkosw048]CAQ|MI[E-H][A-Za-z0-9+/_-]AgE|MII[A-Za-z0-9+/_-]{2}[AQgw]IB|b3BlbnNzaC1rZXktdjEA"
    r"|(?:30[0-7][0-9A-Fa-f]|3081[0-9A-Fa-f]{2}|3082[0-9A-Fa-f]{4})0201|6[Ff]70656[Ee]7373682[Dd]6[Bb]65792[Dd]763100"
)
# The next characters of an encoded key by their bits, also after a line break, written as such or as \n, and an indent.
_BREAK = r"(?:(?:(?:\\r)?\\n|\r?\n)[\x20\t]*)?"
_NEXT = {6: re.compile(_BREAK + "([A-Za-z0-9+/_-]{1,256})"), 4: re.compile(_BREAK + "([0-9A-Fa-f]{1,256})")}
_PADDING = re.compile(r"={0,2}")
# Fewest characters of an encoded key.
_KEY_CHARACTERS = 40
_LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{40}")
_OPENSSH = b"openssh-key-v1\0"


def _decoded(text: str) -> Iterator[bytes]:
    """The bytes that ``text`` may encode, as hex and as base64."""
    text = re.sub(r"\s", "", text)
    if re.fullmatch(r"(?:[0-9a-f]{2})+|(?:[0-9A-F]{2})+", text):
        yield bytes.fromhex(text)
    try:
        yield _from_base64(text.rstrip("="))
    except binascii.Error:
        return


def _from_base64(text: str) -> bytes:
    return base64.b64decode(text.translate(str.maketrans("-_", "+/")) + "=" * (-len(text) % 4), validate=True)


def _der_value(data: bytes, at: int = 0) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER value at ``at``; None if ``data`` doesn't hold it whole."""
    if at + 2 > len(data):
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size >= 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or at + width > len(data):
            return None
        size, at = int.from_bytes(data[at : at + width], "big"), at + width
    return (tag, at, at + size) if at + size <= len(data) else None


def _der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER values that fill ``data`` exactly; else None."""
    fields, at = [], 0
    while at < len(data):
        value = _der_value(data, at)
        if not value:
            return None
        tag, start, at = value
        fields.append((tag, data[start:at]))
    return fields


def _openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH key that ``data`` starts with: three strings, a count, its public keys and the private part."""
    number = lambda at: int.from_bytes(data[at : at + 4], "big")
    at = len(_OPENSSH)
    for _ in range(3):
        at += 4 + number(at)
    left, at = number(at) + 1, at + 4
    while left and at < len(data):
        left, at = left - 1, at + 4 + number(at)
    return min(at, len(data))


def key_size(data: bytes) -> int:
    """Bytes of the private key that ``data`` starts with, or 0: an OpenSSH key, or a DER sequence
    that starts with a version number and goes on with key numbers, an algorithm or a key string."""
    if data.startswith(_OPENSSH):
        size = int.from_bytes(data[len(_OPENSSH) : len(_OPENSSH) + 4], "big")
        return _openssh_size(data) if 0 < size < len(data) else 0
    outer = _der_value(data)
    if not outer or outer[0] != 0x30:
        return 0
    inner = _der_fields(data[outer[1] : outer[2]])
    whole = bool(inner) and len(inner) >= 3 - (inner[-1][0] == 4) and inner[0][0] == 2 and len(inner[0][1]) == 1 and inner[1][0] in (2, 4, 0x30)
    return outer[2] if whole else 0


def _take(text: str, at: int, bits: int, size: int) -> tuple[bytes, int]:
    """Up to ``size`` bytes encoded from ``at`` on, and where their characters end."""
    parts, left = [], -(-8 * size // bits)
    while left and (m := _NEXT[bits].match(text, at)):
        parts.append(m[1][:left])
        left, at = left - len(parts[-1]), m.start(1) + len(parts[-1])
    plain = "".join(parts)
    # A single character over is part of no byte.
    data = _from_base64(plain[: len(plain) - (len(plain) % 4 == 1)]) if bits == 6 else bytes.fromhex(plain[: len(plain) // 2 * 2])
    return data[:size], at


def _key_end(text: str, at: int) -> int:
    """Where the encoded key that starts at ``at`` ends, or 0. No more is decoded than its own lengths ask for."""
    bits = 6 if text[at] in "Mb" else 4
    head, _ = _take(text, at, bits, 4)
    if head[:1] == b"0":
        wide = max(0, head[1] - 0x80)
        size = 2 + wide + int.from_bytes(head[2 : 2 + wide], "big") if wide else 2 + head[1]
        whole = key_size(_take(text, at, bits, size)[0])
    else:
        size, whole = 1024, 0
        while (whole := key_size(_take(text, at, bits, size)[0])) == size:
            size *= 2
    end = _take(text, at, bits, whole)[1]
    return _PADDING.match(text, end).end() if end - at >= _KEY_CHARACTERS else 0


def _keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each encoded key, whatever stands before and after it."""
    at = 0
    while m := _KEY_START.search(text, at):
        end = _key_end(text, m.start())
        if end:
            yield m.start(), end
        at = end or m.start() + 1


def is_signed_token(text: str) -> bool:
    """Whether the first part of ``text`` is a JSON header that names a signing algorithm."""
    for data in _decoded(text.split(".")[0]):
        try:
            header = json.loads(data)
        except ValueError:
            continue
        return isinstance(header, dict) and isinstance(header.get("alg"), str)
    return False


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in code points, by start and then in order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [(*m.span(), "jwt") for m in _JWT.finditer(text) if is_signed_token(m[0])]
    if _LONG_RUN.search(text):
        found += [(*span, "key") for span in _keys(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind). Null and empty texts have none.

    Replaces an input column named ``secrets``. Rows are independent, so repeats and
    other columns don't matter.
    """

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t or "")])

    return docs.withColumn("secrets", find(F.col(text)))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern matches, all spans."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(by_pattern).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"),
    )
