"""Corpus operators against plain Python, on made-up texts."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.llm import boilerplate, mixing, quality, toxicity


def documents(spark, texts, sources):
    rows = [(i, t, sources[i % len(sources)]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_targets_across_many_groups(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 20)
    monkeypatch.setattr(mixing, "FAN_IN", 4)
    rng = np.random.default_rng(4)
    texts = ["word " * n for n in rng.integers(1, 40, 1_500)]
    rows = mixing.mix_sources(documents(spark, texts, ("a", "b", None, "c", "b"))).collect()
    assert len(rows) == 1_500 and all(0 <= r.copies <= 2 for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    # Weights 5, 2, 1, 5 in the order a, b, c, None; no source goes beyond twice its size.
    weights, left = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * sum(sizes.values())
    want = {}
    while weights:
        level = left / sum(weights.values())
        full = [s for s, w in weights.items() if w * level > 2 * sizes[s]]
        for s in full or list(weights):
            want[s] = 2 * sizes[s] if full else weights[s] * level
            left -= want[s] if full else 0
            del weights[s]
    for source in sizes:
        assert targets[source] == pytest.approx(want[source])
        # One document a source stays open at the end; the longest has 39 words.
        assert abs(taken[source] - want[source]) <= 39


def test_lines_go_where_enough_sites_share_them(spark):
    rng = np.random.default_rng(6)
    pool = [f"line {i} with some words" for i in range(40)] + ["too short", "", "  line 3 with some words "]
    texts = ["\n".join(rng.choice(pool, rng.integers(1, 7))) for _ in range(60)] + [None, ""]
    docs = documents(spark, texts, ["a", "b", None, "c", "", "d", "e"])
    sites, keeper = defaultdict(set), {}
    for r in docs.collect():
        for line in (r.text or "").split("\n"):
            if len(line.split()) >= 3:
                sites[line.strip(" ")].add(r.source or "")
                keeper.setdefault(line.strip(" "), r.doc_id)
    shared = {line for line, names in sites.items() if len(names) >= 4}
    assert 5 < len(shared) < len(sites)
    for r in boilerplate.remove_boilerplate(docs).collect():
        text = texts[r.doc_id]
        if text is None:
            assert (r.text, r.n_removed) == (None, 0)
            continue
        kept = [x for x in text.split("\n") if x.strip(" ") not in shared or keeper[x.strip(" ")] == r.doc_id]
        assert (r.text, r.n_removed) == ("\n".join(kept), len(text.split("\n")) - len(kept))


def test_quality_ratio_and_threshold(spark):
    rng = np.random.default_rng(8)
    good, bad = [f"fine{i}" for i in range(12)], [f"Spam{i}" for i in range(12)]
    texts = [" ".join(rng.choice(good if i % 3 else bad, 60)) for i in range(60)] + ["short", None]
    docs = documents(spark, texts, ["a"])
    trusted = docs.where("doc_id % 3 = 1 and doc_id < 60")
    grams = []
    for t in texts:
        w = re.findall(r"\S+", (t or "").lower())
        grams.append([*w, *zip(w, w[1:])])
    raw = Counter(g for x in grams for g in x)
    known = Counter(g for i, x in enumerate(grams) if i % 3 == 1 and i < 60 for g in x)
    cells, n_raw, n_known = 1 << quality.CELL_BITS, sum(raw.values()), sum(known.values())
    weight = min(n_known, cells) + 1

    def ratio(g):
        share = (raw[g] + 1) / (n_raw + cells)
        return np.log((known[g] + weight * share) / (n_known + weight) / share)

    want = [np.mean([ratio(g) for g in x]) if x else 0 for x in grams]
    rows = {r.doc_id: r for r in quality.rate_quality(docs, trusted).collect()}
    assert [rows[i].ratio for i in range(62)] == pytest.approx(want, abs=1e-5)
    own = [round(want[i], 4) for i in range(1, 60, 3) if not rows[i].base_failed]
    threshold = np.median(own) - 3 * (np.median(own) - np.percentile(own, 1))
    assert [rows[i].kept for i in range(62)] == [len((t or "").split()) >= 50 and x >= threshold for t, x in zip(texts, want)]
    assert not any(rows[i].kept for i in range(0, 60, 3))


def test_machine_learns_what_only_a_pair_tells():
    # Two words that mean nothing alone: toxic when both or neither stand in a text.
    table = np.array([[0, 0], [0, 1], [1, 0], [1, 1]] * 50, dtype=np.float32)
    toxic = (table[:, 0] == table[:, 1]).astype(float)
    held = toxicity.fit_machine(table, toxic)
    sums = table @ held[2:].T
    margin = held[0, 0] + table @ held[1] + (sums**2 - table @ held[2:].T**2).sum(axis=1) / 2
    assert ((margin > 0) == (toxic == 1)).all()
