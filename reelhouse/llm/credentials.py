"""Find credentials in texts, and tell copied examples from live-looking ones.

Patterns find labelled values, access keys and long hexadecimal strings, and
also unlabelled random-looking values.  Hashes of all values are then counted
over the whole corpus by distinct repositories and owners: a value that many
owners carry is an example that people copy; a value of one or two owners looks
live.  Unlabelled values are reported only when they look live.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import stage
from reelhouse.sources.tables import table_path

KINDS = ("assign", "access", "hex", "bare")
LABEL = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = re.compile(LABEL + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
LABEL_PARTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
BARE = re.compile(r"[A-Za-z0-9_-]{24,}")
MAX_OWNERS = 2

SPAN = "struct<start: long, kind: int, end: long, value: long>"


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, value)`` in code points, ordered by start, then kind."""
    spans = []
    small = text.lower()
    if any(x in small for x in LABEL_PARTS):
        spans += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    # Of the spans that start before a value ends, the one that reaches furthest tells whether any overlaps it.
    spans.sort()
    starts, reach = [s[0] for s in spans], list(accumulate((s[2] for s in spans), max))
    for m in BARE.finditer(text):
        value, before = m[0], bisect_left(starts, m.end())
        mixed = re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)
        if mixed and not (before and reach[before - 1] > m.start()):
            spans.append((m.start(), 3, m.end(), value))
    return sorted(spans)


def _digest(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.random.default_rng()
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.int64())])
    for batch in batches:
        found = [find_spans(x.as_py() or "") for x in batch.column("text")]
        base = [[s for s in spans if s[1] < 3] for spans in found]
        texts = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b, _ in spans) for spans in base]
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("owner"), pa.array(names.integers(0, 2**63, len(found)))]
            + [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(3)]
            + [pa.array([hashlib.sha256(x.encode()).hexdigest() for x in texts]),
               pa.array([[(a, k, b, _digest(v)) for a, k, b, v in spans] for spans in found], pa.list_(span))],
            ["doc_id", "owner", "row", "n_assign", "n_access", "n_hex", "base_sha256", "found"])


def find_credentials(docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, counts of the labelled kinds, and
    ``found``, an array of ``start, kind, end, value, owners, repositories, live``.

    Positions count code points; ``kind`` indexes ``KINDS``; ``value`` is a hash.
    Values of at most ``max_owners`` owners are ``live``; unlabelled values are
    left out unless they are.  NULL texts count as empty; a NULL owner is one owner.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                        F.col(repository).cast("string").alias("repository"), F.col("text"))
    scanned = stage(texts.select("doc_id", F.struct("owner", "repository").alias("owner"), "text")
                    .mapInArrow(_scan, "doc_id long, owner struct<owner: string, repository: string>, row long, n_assign long, "
                                       f"n_access long, n_hex long, base_sha256 string, found array<{SPAN}>"), "spans")
    spans = scanned.where(F.size("found") > 0).select("row", "owner.owner", "owner.repository", F.explode("found").alias("span"))
    spread = (spans.groupBy("span.value").agg(F.countDistinct("owner").alias("owners"), F.countDistinct("repository").alias("repositories")))
    judged = (spans.join(spread, spans["span.value"] == spread["value"]).withColumn("live", F.col("owners") <= max_owners)
              .where((F.col("span.kind") < 3) | F.col("live"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.kind", "span.end", "span.value", "owners", "repositories", "live"))).alias("found")))
    return scanned.drop("found", "owner").join(judged, "row", "left").drop("row")


def document_credentials(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in all documents, with sources as their owners."""
    found = find_credentials(spark.read.parquet(table_path(location, "documents")))
    spans = F.coalesce("found", F.array())
    kinds = F.array(*[F.lit(k) for k in KINDS])
    joined = F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    return found.withColumn("found", F.coalesce("found", F.filter("found", lambda s: F.lit(False)))).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256",
        F.when(F.col("found").isNull(), F.lit("")).otherwise(joined).alias("spans"),
        F.coalesce(F.size(F.filter("found", lambda s: s["live"])), F.lit(0)).alias("n_live"))
