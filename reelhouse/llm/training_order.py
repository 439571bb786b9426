"""Write a corpus as training sequences in their final, shuffled order.

All documents form one stream of token ids, each followed by an end token, that
is cut into sequences of one length.  A keyed Feistel network permutes the
sequence numbers: numbers outside the range walk on along their cycle until
they fall inside.  So every sequence has its own slot, known without any table.
Slots are dealt by range into shards, flat files of fixed stride: slot ``s``
starts at ``s % per_shard * stride`` of shard ``s // per_shard``, and a reader
resumes at any slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.storage import fresh_folder, open_folder, stage, write_file
from reelhouse.llm.tokens import END, token_ids
from reelhouse.llm.words import mix
from reelhouse.sources.tables import table_path

SEQUENCE_TOKENS = 2_048
SHARD_SEQUENCES = 8_192
CHUNK_TOKENS = 1 << 24


def slots(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of ``0 .. size - 1`` chosen by ``key``, applied to ``numbers``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, 7, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << half | right
        walking = out >= size
    return out.astype(np.int64)


def _packed(body: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=6).compress(body, asbytes=True)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_in_order(docs: DataFrame, folder: str, end: int, dtype: str = "uint8", length: int = SEQUENCE_TOKENS,
                   per_shard: int = SHARD_SEQUENCES, key: int = 17) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``tokens``: ids of ``dtype`` as bytes) to shards in ``folder``.

    Returns ``slot, shard, offset, sequence, checksum, doc_ids``, one row per
    sequence, which is also kept in ``folder``.  ``docs`` must come from a stored table without
    a shuffle: it is read twice and must keep its order.  NULL tokens count as
    none; every row still has its end token.  The last sequence is filled up
    with end tokens.
    """
    spark, width = docs.sparkSession, np.dtype(dtype).itemsize
    # One RDD fixes the partitions for both passes, whatever executors come or go.
    rows = docs.select("doc_id", F.coalesce("tokens", F.lit(b"")).alias("tokens")).rdd
    counts = rows.mapPartitions(lambda part: [sum(len(r[1]) // width + 1 for r in part)]).collect()
    first = np.concatenate(([0], np.cumsum(counts))).astype(np.int64)
    stored = docs.agg(F.coalesce(F.sum(F.floor(F.length("tokens") / width)), F.lit(0)) + F.count(F.lit(1))).first()[0]
    if stored != first[-1]:
        raise ValueError("the documents changed while they were read")
    size = -(-int(first[-1]) // length)
    shards = -(-size // per_shard)
    ending = np.array([end], dtype=dtype).tobytes()

    def deal(stream: bytes, at: int, ids: list, starts: list[int]) -> Iterator[tuple[int, tuple]]:
        """The stream's stretch from token ``at``, cut at sequence bounds and packed per shard."""
        until = at + len(stream) // width
        numbers = np.arange(at // length, -(-until // length))
        begin, stop = np.maximum(numbers * length, at), np.minimum((numbers + 1) * length, until)
        slot = slots(numbers, size, key)
        low = np.maximum(np.searchsorted(starts, begin, side="right") - 1, 0)
        high = np.searchsorted(starts, stop, side="left")
        for shard in np.unique(slot // per_shard):
            own = np.flatnonzero(slot // per_shard == shard)
            body = b"".join(stream[(begin[i] - at) * width:(stop[i] - at) * width] for i in own)
            yield int(shard), (slot[own], numbers[own], begin[own] % length, stop[own] - begin[own],
                               [ids[low[i]:high[i]] for i in own], len(body), _packed(body))

    def cut(part: int, docs: Iterable) -> Iterator[tuple[int, tuple]]:
        at = int(first[part])
        held, ids, starts, n = [], [], [], 0
        for doc_id, tokens in docs:
            ids.append(doc_id)
            starts.append(at + n)
            held += [bytes(tokens), ending]
            n += len(tokens) // width + 1
            if n >= CHUNK_TOKENS:
                yield from deal(b"".join(held), at, ids, starts)
                at, held, ids, starts, n = at + n, [], [], [], 0
        if n:
            yield from deal(b"".join(held), at, ids, starts)

    def write(shard: int, pieces: Iterable) -> Iterator[tuple]:
        if shard >= shards:
            return
        base = shard * per_shard
        sequences = np.full((min(per_shard, size - base), length), end, dtype=dtype)
        number, holds = np.zeros(len(sequences), dtype=np.int64), [set() for _ in sequences]
        for _, (slot, numbers, offset, count, ids, n, body) in pieces:
            tokens, at = np.frombuffer(pa.decompress(body, n, "zstd", asbytes=True), dtype=dtype), 0
            for s, k, o, c, own in zip(slot - base, numbers, offset, count, ids, strict=True):
                sequences[s, o:o + c] = tokens[at:at + c]
                number[s] = k
                holds[s].update(own)
                at += c
        write_file(folder, shard_name(shard), [sequences.tobytes()])
        for i, sequence in enumerate(sequences):
            yield (base + i, shard, i * length * width, int(number[i]), zlib.crc32(sequence.tobytes()),
                   sorted(x for x in holds[i] if x is not None))

    written = rows.mapPartitionsWithIndex(cut).partitionBy(max(shards, 1), int).mapPartitionsWithIndex(write)
    schema = "slot long, shard int, offset long, sequence long, checksum long, doc_ids array<long>"
    spark.createDataFrame(written, schema, verifySchema=False).write.parquet(f"{folder}/slots")
    return spark.read.schema(schema).parquet(f"{folder}/slots")


def read_from(folder: str, slot: int, dtype: str = "uint8", length: int = SEQUENCE_TOKENS,
              per_shard: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """The sequences from ``slot`` on, in order, read one after another."""
    store, root = open_folder(folder)
    stride = length * np.dtype(dtype).itemsize
    while store.get_file_info(path := f"{root}/{shard_name(slot // per_shard)}").is_file:
        with store.open_input_file(path) as file:
            file.seek(slot % per_shard * stride)
            while body := file.read(stride):
                yield np.frombuffer(body, dtype=dtype)
                slot += 1
        if slot % per_shard:
            return


def write_tokens(docs: DataFrame, folder: str, **options: int) -> DataFrame:
    """``write_in_order`` with the 16-bit token ids of ``docs`` (``doc_id``, ``text``), encoded once."""
    return write_in_order(stage(token_ids(docs), "tokens"), folder, END, "uint16", **options)


def order_documents(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids, and list the slots."""
    return write_tokens(spark.read.parquet(table_path(location, "documents")), fresh_folder(spark, "training"))
