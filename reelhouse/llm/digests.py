"""Short fingerprints of whole texts that stay alike when a part of the text changes.

Three bytes of each window of eight are hashed into buckets.  A digest says for
each bucket in which quarter of all buckets its count lies, and how long the
text is.  Two digests differ by the distance between their buckets, against what
two unrelated digests with the same shares of quarters would show, and by length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from reelhouse.llm.words import BYTE_VALUES, mix, slices, utf8

BUCKET_BITS = 10
BUCKETS = 1 << BUCKET_BITS
# The places in a window whose bytes make a triplet.
PLACES = (0, 3, 7)
QUARTERS = [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]
# Lengths are kept in eighths of a doubling; each doubling counts as a tenth of the whole range.
LENGTH_STEPS = 8
DOUBLING = 0.1


def bucket_quarters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per text of a slice: for each bucket the number of quartiles that its count exceeds."""
    n, rows = len(bounds) - 1, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Zero bytes after each text give its last bytes whole windows of their own.
    padded = np.zeros(len(data) + PLACES[-1] * n, dtype=np.uint8)
    at = np.arange(len(data)) + PLACES[-1] * rows
    padded[at] = data
    hashed = np.zeros(len(data), dtype=np.uint64)
    for k, place in enumerate(PLACES):
        hashed += BYTE_VALUES[padded[at + place]] * np.uint64(2 * k + 1)
    buckets = (mix(hashed) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    counts = np.bincount(rows * BUCKETS + buckets, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.int32)
    quartiles = np.partition(counts, QUARTERS, axis=1)[:, QUARTERS]
    return sum((counts > quartiles[:, k, None]).astype(np.uint8) for k in range(3))


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    found = []
    for _, _, data, bounds in slices(texts):
        q = bucket_quarters(data, bounds)
        packed = q[:, ::4] | q[:, 1::4] << 2 | q[:, 2::4] << 4 | q[:, 3::4] << 6
        lengths = np.round(np.log2(np.diff(bounds) + 1) * LENGTH_STEPS).astype(np.uint8)
        found += [row.tobytes().hex() for row in np.column_stack((lengths, packed))]
    return pa.array(found, pa.string())


def _read(digests: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(lengths, quarters)`` of digests."""
    raw = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), dtype=np.uint8).reshape(len(digests), -1)
    return raw[:, 0].astype(np.int64), np.stack([raw[:, 1:] >> s & 3 for s in (0, 2, 4, 6)], axis=2).reshape(len(raw), -1)


@F.arrow_udf(DoubleType())
def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    whole = pc.and_(left.is_valid(), right.is_valid())
    if not whole.true_count:
        return pa.nulls(len(left), pa.float64())
    (n, a), (m, b) = _read(left.filter(whole)), _read(right.filter(whole))
    apart = np.abs(a.astype(np.int8) - b).mean(axis=1)
    shares = [np.stack([(x == k).mean(axis=1) for k in range(4)], axis=1) for x in (a, b)]
    usual = np.einsum("ri,ij,rj->r", shares[0], np.abs(np.subtract.outer(np.arange(4), np.arange(4))), shares[1])
    differs = np.where(apart > 0, apart / np.maximum(usual, 1e-9), 0) + np.abs(n - m) / LENGTH_STEPS * DOUBLING
    score = np.full(len(left), np.nan)
    score[whole.to_numpy(zero_copy_only=False)] = 1 - np.minimum(differs, 1)
    return pa.array(score, from_pandas=True)


def fingerprint(text: str | Column) -> Column:
    """The digest of a text as hexadecimal digits.

    Equal texts have equal digests.  NULL counts as the empty text.
    """
    return _fingerprints(utf8(text))


def likeness(left: str | Column, right: str | Column) -> Column:
    """How alike two digests are, from 0 (unrelated) to 1 (equal); NULL if either is."""
    return _likeness(left, right)
