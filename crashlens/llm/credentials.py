"""Secret scan that links the parts of multipart credentials.

Spans with a clear shape (an assigned secret, an access key id, a long
hexadecimal string) are always reported.  Weaker candidates, such as a user name,
a random-looking token or a service address, are common in harmless text; they
are reported only when the parts that complete them stand nearby.  Parts meet in
an interval join over fixed-width scopes that carries only each scope's outermost
positions, so a document with many parts never pairs them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from crashlens.llm.shingles import text_blocks
from crashlens.scratch import Scratch

SCOPE = 300  # code points between the starts of parts that belong together

ASSIGN = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Weak parts: a named account, a long token of mixed characters, a service address.
ACCOUNT = re.compile(r"""(?:[Uu][Ss][Ee][Rr](?:[Nn][Aa][Mm][Ee])?|[Ll][Oo][Gg][Ii][Nn]|[Cc][Ll][Ii][Ee][Nn][Tt]_?[Ii][Dd])["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{32,}")
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}")

KINDS = ["assign", "access", "hex", "account", "random", "endpoint"]
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "account": "identifier", "endpoint": "endpoint"}
# What must stand nearby before a weak part is reported.
NEEDS = {"account": ["secret"], "random": ["identifier"], "endpoint": ["identifier", "secret"]}
BASE = 3  # the first kinds are reported on their own

KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
NAMES = (b"user", b"login", b"client_id", b"clientid")
TOKEN_BYTES = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"))
SPAN = "struct<start:int,kind:int,end:int>"


def find_parts(text: str, lowered: bytes, long_run: bool) -> list[tuple[int, int, int]]:
    """All candidate parts as (start, kind, end) in code points.

    ``lowered`` (the text's bytes, lower-cased) and ``long_run`` (whether 20 token
    characters follow one another) tell which patterns cannot match.
    """
    found = []
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if long_run:
        for kind, pattern in ((1, ACCESS), (2, HEX), (4, RANDOM)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    if any(word in lowered for word in NAMES):
        found += [(m.start(), 3, m.end()) for m in ACCOUNT.finditer(text)]
    if b"://" in lowered:
        found += [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    return sorted(found)


def candidate_parts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``parts`` of every document, read over the whole text; NULL counts as empty."""
    kinds = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, data, offsets in text_blocks(batch["text"]):
                # Rows in which more than 19 token characters follow one another.
                other = np.flatnonzero(np.concatenate(([True], ~TOKEN_BYTES[data], [True])))
                runs = other[:-1][np.diff(other) > 20]
                long_rows = np.zeros(len(offsets), bool)
                for run, end in zip(runs, other[np.searchsorted(other, runs) + 1]):
                    long_rows[np.searchsorted(offsets, run, side="right") - 1 : np.searchsorted(offsets, end)] = True
                for i, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                    held = data[a:b].tobytes()
                    parts.append([dict(start=s, kind=k, end=e) for s, k, e in find_parts(held.decode(), held.lower(), long_rows[i])])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(parts, kinds)], names=["doc_id", "parts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id long, parts array<{SPAN}>"
    )


def linked_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts whose complements start within ``scope`` code points: ``row``, ``start``, ``kind``, ``end``."""
    role = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("kind") + 1)
    placed = parts.withColumns({"role": role, "bucket": F.floor(F.col("start") / scope)})
    outermost = placed.groupBy("row", "bucket", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = outermost.select(
        "row", F.col("role").alias("other"), "first", "last", F.explode(F.array(*[F.col("bucket") + i for i in (-1, 0, 1)])).alias("bucket")
    )
    needs = F.element_at(F.array(*[F.array(*map(F.lit, NEEDS.get(k, [""]))) for k in KINDS]), F.col("kind") + 1)
    weak = placed.where(F.col("kind") >= BASE)
    # Of a neighbouring scope, its nearest position decides; within one, all are close enough.
    close = (F.col("first") - F.col("start") <= scope) & (F.col("start") - F.col("last") <= scope)
    met = weak.join(near, ["row", "bucket"]).where(close & F.array_contains(needs, F.col("other")))
    seen = met.groupBy("row", "start", "kind", "end").agg(F.collect_set("other").alias("seen"))
    return seen.where(F.size("seen") == F.size(needs)).select("row", "start", "kind", "end")


def scan_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end; code points, end exclusive) of every document.

    Spans are sorted by start, then by the order of ``KINDS``.  Each row is
    scanned by itself, also when ids repeat or are NULL; a NULL or empty text has
    no spans.
    """
    scratch = Scratch(docs.sparkSession, "credentials")
    rows = scratch.write(candidate_parts(docs).withColumn("row", F.monotonically_increasing_id()), "parts")
    weak = F.exists("parts", lambda p: p["kind"] >= BASE)
    parts = rows.where(weak).select("row", F.explode("parts").alias("part")).select("row", "part.*")
    linked = linked_parts(parts, scope).groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))
    base = F.filter("parts", lambda p: p["kind"] < BASE)
    spans = F.array_sort(F.concat(base, F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))))
    return rows.join(linked, "row", "left").select("doc_id", spans.alias("spans"))


def span_list(spans, kinds: int = len(KINDS)):
    """Spans of the first ``kinds`` kinds as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    kept = F.filter(spans, lambda s: s["kind"] < kinds)
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
