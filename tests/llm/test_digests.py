"""Digests against a plain count of byte triplets, and how well they tell edits from other texts."""

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import digests


def odd_texts():
    return [None, "", "a", "b", "abcdefg", "abcdefgh", "abcdefgh", "\N{GRINNING FACE}" * 3, " " * 300_000, "word " * 5000]


def test_quarters_match_a_plain_count():
    texts = [(t or "").encode() for t in odd_texts()]
    data, bounds = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)])
    rows = digests.bucket_quarters(data, bounds)
    for text, row in zip(texts[:8], rows):
        counts = [0] * digests.BUCKETS
        padded = text + bytes(7)
        for i in range(len(text)):
            h = sum(int(digests.BYTE_VALUES[padded[i + p]]) * (2 * k + 1) for k, p in enumerate((0, 3, 7))) % 2**64
            counts[int(digests.mix(np.array([h], dtype=np.uint64))[0]) >> 54] += 1
        ranked = sorted(counts)
        assert row.tolist() == [sum(c > ranked[q] for q in digests.QUARTERS) for c in counts]


def test_equal_texts_have_equal_digests(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in docs.select("doc_id", digests.fingerprint("text").alias("f")).withColumn(
        "same", digests.likeness("f", "f")).withColumn("none", digests.likeness("f", F.lit(None).cast("string"))).collect()}
    assert len({r.f for r in rows.values()}) == len({t or "" for t in texts})
    assert all(r.same == 1 and r.none is None for r in rows.values())
    assert rows[5].f == rows[6].f and rows[0].f == rows[1].f
    assert docs.limit(0).select(digests.fingerprint("text")).count() == 0


def test_edits_are_told_from_other_texts(spark):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("etaoinshrd"), rng.integers(2, 8))) for _ in range(400)]
    texts = [" ".join(rng.choice(words, rng.integers(40, 400))) for _ in range(200)]
    pairs = [(t, t[:len(t) * 3 // 4] + u[:len(t) // 4], u) for t, u in zip(texts, texts[1:])]
    f = [digests.fingerprint(c).alias(c) for c in ("text", "edited", "other")]
    rows = spark.createDataFrame(pairs, "text string, edited string, other string").select(*f).select(
        digests.likeness("text", "edited").alias("near"), digests.likeness("text", "other").alias("far")).collect()
    assert min(r.near for r in rows) > max(r.far for r in rows) and all(0 <= r.far <= r.near <= 1 for r in rows)
