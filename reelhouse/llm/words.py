"""Words and word hashes of whole texts, computed on the bytes of an Arrow batch.

A word is a run of bytes other than space and tab to carriage return, the
pattern ``[^\\x20\\x09-\\x0D]+``.  All functions work on numpy arrays over
many texts at once; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_RNG = np.random.default_rng(20240229)
# A random 64-bit value for each byte, with A-Z valued as a-z in the second table.
BYTE_VALUES = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
BASE = 0x9E3779B97F4A7C15 | 5
STEP = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """One entry per word, in text order."""

    rows: np.ndarray  # index of the text
    starts: np.ndarray  # byte positions in the slice
    ends: np.ndarray
    hashes: np.ndarray


def utf8(text: str | Column) -> Column:
    """The text's bytes; NULL counts as the empty text."""
    return F.coalesce((F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b""))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)
    return table(BASE), table(pow(BASE, -1, 2**64))


def slices(column: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of whole texts of about ``limit`` bytes.

    Yields ``(first row, end row, bytes, bounds)``; text ``i`` of the run is
    ``bytes[bounds[i]:bounds[i + 1]]``.
    """
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    if not len(column):
        return
    at = np.frombuffer(column.buffers()[1], dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, side="right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte spans ``starts`` to ``ends``; equal spans have equal hashes."""
    up, down = _powers(1 << max(20, (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER_VALUES if lower else BYTE_VALUES)[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[np.minimum(starts, len(down) - 1)])


def find_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False, breaks: np.ndarray = IS_SPACE) -> Words:
    """All words of a slice; equal words have equal hashes (``lower``: ignoring
    the case of A-Z).  ``breaks`` marks the bytes that part words."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    space = breaks[data]
    before = np.concatenate(([True], space[:-1]))
    after = np.concatenate((space[1:], [True]))
    before[bounds[:-1][bounds[:-1] < len(data)]] = True
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    hashes = span_hashes(data, starts, ends, lower)
    return Words(np.searchsorted(bounds, starts, side="right") - 1, starts, ends, hashes)


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, hash)`` of every run of ``size`` words inside one text."""
    n = len(words.rows) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(words.rows[:n] == words.rows[size - 1:])
    h = np.zeros(len(first), dtype=np.uint64)
    for k in range(size):
        h = h * STEP + words.hashes[first + k]
    return first, mix(h)


def pack_array(values: np.ndarray) -> bytes:
    """An array of 64-bit numbers as compressed bytes; see ``fold_arrays``."""
    return len(values).to_bytes(8, "little") + pa.compress(values.astype(np.uint64).tobytes(), "zstd", asbytes=True)


def _unpack_array(body: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(body[:8], "little")
    return np.frombuffer(pa.decompress(body[8:], size, "zstd", asbytes=True), dtype=np.uint64)


def fold_arrays(df: DataFrame, column: str, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """``combine`` over the equally long arrays stored in ``column`` by ``pack_array``.

    The arrays have one fixed length, whatever the input's size, and meet in a
    tree of partial results, of which the last one is returned.  None when
    there is no row.  ``df`` should be a stored table.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for body in batch.column(0):
                part = _unpack_array(body.as_py())
                total = part if total is None else combine(total, part)
        if total is not None:
            yield pa.record_batch([pa.array([pack_array(total)], pa.binary())], ["body"])

    tasks = df.rdd.getNumPartitions()
    parts = df.select(column).mapInArrow(fold, "body binary")
    while tasks > 1:
        tasks = -(-tasks // 8)
        parts = parts.repartition(tasks).mapInArrow(fold, "body binary")
    last = parts.first()
    return None if last is None else _unpack_array(bytes(last[0]))


def add_arrays(df: DataFrame, column: str) -> np.ndarray | None:
    """The sum of the arrays stored in ``column``; see ``fold_arrays``."""
    return fold_arrays(df, column, np.add)
