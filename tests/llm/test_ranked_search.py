"""Ranked search against a plain scoring of every document, on made-up rows."""

import math
import re

import numpy as np

from reelhouse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, count=10):
    found = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    held = {}
    for _, t in found:
        for x in set(t):
            held[x] = held.get(x, 0) + 1
    rows = []
    for item, text in items:
        scores = []
        for i, t in found:
            m = 25 + 75 * len(t) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[x] + 1))) * (10**9 * t.count(x) // (1000 * t.count(x) + 8 * m))
                        for x in terms(text) if x in t)
            scores += [(-score, i is None, i)] if score else []
        scores = sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:count]
        rows += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(scores, 1)]
    return sorted(rows, key=str)


def made_up_rows():
    rng = np.random.default_rng(4)
    words = [f"w{k}" for k in range(200)]
    odds = 1 / np.arange(1, 201)
    texts = [" ".join(rng.choice(words, rng.integers(1, 60), p=odds / odds.sum())) for _ in range(150)]
    texts += [None, "", " .,;", "W1-w2_w3 \N{LATIN SMALL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE}", *[texts[0]] * 15, "w199 " * 20_000]
    docs = [(None if i == 20 else i, t) for i, t in enumerate(texts)]
    asked = [" ".join(rng.choice(words, 12)) for _ in range(70)]
    return docs, [*enumerate([*asked, texts[0], "w5 w5 w5 w9", "nowhere", None, "", "\N{LATIN SMALL LETTER E WITH ACUTE}t\N{LATIN SMALL LETTER E WITH ACUTE}"])]


def frame(spark, rows, key):
    """Rows with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], f"{key} long, text string, block string, row int")


def test_same_ranks_as_plain_scoring(spark):
    docs, items = made_up_rows()
    found = ranked_search.search(frame(spark, docs, "doc_id").repartition(12), frame(spark, items, "item_id"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items)


def test_empty_tables_and_repeated_items(spark):
    docs, items = made_up_rows()
    docs, items = docs[:12], [*items[:2], items[0]]
    assert ranked_search.search(frame(spark, docs, "doc_id").limit(0), frame(spark, items, "item_id")).count() == 0
    assert ranked_search.search(frame(spark, docs, "doc_id"), frame(spark, items, "item_id").limit(0)).count() == 0
    found = ranked_search.search(frame(spark, docs, "doc_id"), frame(spark, items, "item_id"), count=3, owners=1)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items[:2], 3)
