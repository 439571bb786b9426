"""Credential spans against a plain reading of the rules.  All credentials here are made up for the test."""

import hashlib
import re

import numpy as np

from reelhouse.llm import credentials

PARTS = ["password: ", "API_KEY='", "token=", "Secret\" : \"", "abcdefgh12", "short", "AKIA" + "Q7" * 8, "AKIA12", "0f" * 16, "0f" * 15,
         "aB3" * 9, "aB3" * 7, "'", " ", "\n", "\U0001f511 ", "-", "="]


def plain_spans(text):
    label = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)"""
    base = [(m.start(), 0, m.end()) for m in re.finditer(label, text, re.I | re.A) if len(m[1]) >= 8]
    base += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    base += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    bare = [(m.start(), 3, m.end()) for m in re.finditer("[A-Za-z0-9_-]{24,}", text)
            if all(re.search(c, m[0]) for c in ("[0-9]", "[a-z]", "[A-Z]"))
            and not any(a < m.end() and m.start() < b for a, _, b in base)]
    return sorted(base), sorted(base + bare)


def random_texts(n):
    rng = np.random.default_rng(7)
    return ["".join(rng.choice(PARTS, rng.integers(0, 30))) for _ in range(n)]


def test_spans_match_a_plain_reading():
    for text in random_texts(3_000):
        assert [s[:3] for s in credentials.find_spans(text)] == plain_spans(text)[1]


def test_counts_and_digests_of_whole_rows(spark):
    texts = [*random_texts(60), None, ""]
    docs = spark.createDataFrame([(i, t, f"o{i}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in credentials.find_credentials(docs).collect()}
    for i, text in enumerate(texts):
        base = plain_spans(text or "")[0]
        listed = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in base)
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(s[1] == k for s in base) for k in range(3))
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_a_text_dense_with_secrets_takes_no_quadratic_time():
    text = " ".join(f"token=abcdefgh{i:06d} aB3{i:030d}" for i in range(60_000))
    assert len(credentials.find_spans(text)) == 120_000
