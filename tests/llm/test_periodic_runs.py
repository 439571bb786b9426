"""Periodic runs against a search of every start and period, on made-up rows."""

import numpy as np

from reelhouse.llm import periodic_runs


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                part = words[start:end]
                if all(part[q:] != part[:-q] for q in range(1, period)):
                    found.append((start, end - start, period))
            start = max(start + 1, end - period + 1)
    return sorted(found)


def made_up_texts():
    rng = np.random.default_rng(8)
    texts = []
    for _ in range(250):
        words = []
        while len(words) < rng.integers(10, 200):
            part = rng.choice(["a", "b", "c", "d"][:rng.integers(1, 5)], rng.integers(1, 12)).tolist()
            words += part * int(rng.integers(1, 7)) + part[:rng.integers(0, len(part) + 1)]
        texts.append(" ".join(words))
    # Nested and overlapping runs, and a long one.
    texts += ["a a a a a a b " * 5, "x y " * 4 + "x " * 8, "a b c " * 5 + "b c a b c " * 6, " ".join(f"w{i % 700}" for i in range(6000))]
    return [*texts, None, "", " \n\t ", "one", "same " * 5, "same " * 6, "same\x0b" * 6 + "\N{NO-BREAK SPACE} end"]


def test_same_runs_as_trying_every_period(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, n_words int")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(rows) == len(texts) and sum(len(r.runs) for r in rows.values()) > 300
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        want = plain_runs(words)
        gone = {k for s, n, q in want for k in range(s + q, s + n)}
        assert [tuple(r) for r in rows[i].runs] == want, text
        assert (rows[i].n_words, rows[i].collapsed) == (len(words), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_runs_of_any_small_text():
    for size in range(1, 13):
        for code in range(2**size):
            words = [code >> i & 1 for i in range(size)]
            assert periodic_runs.find_runs(words) == plain_runs(words)
