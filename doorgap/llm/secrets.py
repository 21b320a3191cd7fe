"""Secrets in texts: keyword prefilter, anchored patterns, checksum validation.

One Aho-Corasick pass over the lower-cased text finds the keywords that start a
secret; each pattern is then tried only where its keyword stands. Hexadecimal keys
have no keyword and are found as runs. Access tokens that carry a checksum count
only if it holds.

Kinds, in the order in which spans at one place are listed:

* ``assign``: a value of 6 or more characters given to a password, secret, token or API key;
* ``access``: an access key id of 20 or more characters;
* ``hex``: a run of 24 or more lower-case hexadecimal digits;
* ``checked``: a prefixed access token whose last six characters are the CRC-32 of its body.

Spans count code points; the end is exclusive. A null text counts as empty. Every
input row gives one output row, repeated rows included; other columns are not read.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from doorgap.llm.common import LOWER, UPPER, table

KINDS = ("assign", "access", "hex", "checked")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS_WORDS = ("akia",)
CHECKED_WORDS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

_TO_LOWER = str.maketrans(UPPER, LOWER)
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("assign", ASSIGN_WORDS), ("access", ACCESS_WORDS), ("checked", CHECKED_WORDS)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """The CRC-32 of a token's body as six base-62 digits."""
    n, digits = zlib.crc32(body.encode()), ""
    while n:
        n, d = divmod(n, 62)
        digits = _BASE62[d] + digits
    return digits.rjust(6, "0")


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of each secret, in order."""
    if not text:
        return []
    spans = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lower = text.lower() if text.isascii() else text.translate(_TO_LOWER)
    free = dict.fromkeys(KINDS, 0)  # matches of one kind don't overlap
    for last, (kind, length) in _keywords().iter(lower):
        start = last - length + 1
        if start < free[kind]:
            continue
        if kind == "assign":
            if m := _ASSIGN.match(text, start):
                free[kind] = m.end()
                if len(m[1]) >= 6:
                    spans.append((start, 0, m.end()))
        elif kind == "access":
            if m := _ACCESS.match(text, start):
                free[kind] = m.end()
                if m.end() - start >= 20:
                    spans.append((start, 1, m.end()))
        elif (m := _CHECKED.match(text, start)) and checksum(m[1]) == m[2]:
            free[kind] = m.end()
            spans.append((start, 3, m.end()))
    return sorted(spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        found = [
            [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py())] for t in batch["text"]
        ]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])


def scan_documents(docs: DataFrame) -> DataFrame:
    """doc_id and the secrets in the text, as an array of (kind, start, end)."""
    return docs.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, secrets array<struct<kind:string,start:bigint,end:bigint>>"
    )


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _scan(batches):
        rows = []
        for found in batch["secrets"].to_pylist():
            said = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in found]
            base = ",".join(x for k, x in said if k != "checked")
            count = [sum(k == kind for k, _ in said) for kind in KINDS]
            rows.append((*count, hashlib.sha256(base.encode()).hexdigest(), ",".join(x for _, x in said)))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:4]), *(pa.array(c, pa.string()) for c in columns[4:])],
            ["doc_id", "n_assign", "n_access", "n_hex", "n_checked", "base_sha256", "spans"],
        )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets by kind and where they stand, for redaction and for warning their owners."""
    return table(spark, folder, "documents").select("doc_id", "text").mapInArrow(
        _report,
        "doc_id long, n_assign long, n_access long, n_hex long, n_checked long, base_sha256 string, spans string",
    )
