"""Corpus operators against brute force and exact round trips, on small made-up rows."""

import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import boilerplate, credentials, length_buckets, mixing, near_duplicates, neighbours, quality, separators, tokens, toxicity, training_order
from reelhouse.llm.storage import fresh_folder, write_file
from reelhouse.llm.words import utf8

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, label string"


def make(spark, texts, sources=("a", "b", None)):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, sources[i % len(sources)], None, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def odd_texts():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(words, 60)) for _ in range(6)]
    near = [" ".join(w if rng.random() > rate else "Z" for w in t.split(" ")) for t in base for rate in (0.01, 0.03, 0.06)]
    return [*base, *near, base[0].upper(), None, "", "  \n ", "one two", "One  TWO", "one", " ".join(rng.choice(words, 30_000))]


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))})
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicates.near_duplicates(make(spark, texts)).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]
    assert near_duplicates.near_duplicates(make(spark, texts).limit(0)).count() == 0


def test_large_crowds_meet_only_their_outsiders(spark, monkeypatch):
    # Near copies of one text: about half of all pairs overlap enough, so many miss the first node.
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"x{i}" if k in at else w for k, w in enumerate(base)) for i in range(300) for at in [set(rng.choice(200, 3 + i % 4))]]
    sets = [{tuple(w[i:i + 5]) for i in range(196)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    monkeypatch.setattr(near_duplicates, "SAMPLE_NODES", 4)
    found = near_duplicates.near_duplicates(make(spark, texts)).collect()
    assert [r.component_id for r in sorted(found)] == group

    members = spark.range(8_000).selectExpr("id as node", "1L as crowd", "if(id < 8, id, 100L) as label")
    dealt = near_duplicates._deal(members, near_duplicates._mixed(members, "crowd", "label"), "crowd", "label")
    assert dealt.count() <= 8_000 + 8 * 1_000
    blocks = dealt.groupBy("low", "high").agg(F.collect_set("node").alias("nodes")).collect()
    assert all(set().union(*[b.nodes for b in blocks if i in b.nodes]) == set(range(8_000)) for i in range(8))


def test_mix_reaches_targets_and_repeats(spark):
    docs = make(spark, [None, "", *("word " * (1 + i % 9) for i in range(600))])
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    assert all(r.taken == r.size * r.copies and 0 <= r.copies <= 2 for r in rows)
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 9


def test_rows_without_or_with_shared_ids_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcdef"]
    ids = [None, None, None, 7, 7, 8, 9]
    docs = spark.createDataFrame(list(zip(ids, [*texts, texts[5]], "s" * 7)), "doc_id long, text string, source string")
    kept = near_duplicates.keep_one_per_group(docs)
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted(zip(texts, ids))
    blank = spark.createDataFrame([(None, "", "s")], docs.schema)
    mixed = mixing.repeat_documents(docs.limit(6).union(blank), share=2, most=2)
    assert sorted(r.text for r in mixed.collect()) == sorted(texts * 2)


def test_widespread_lines_stay_once(spark):
    shared, rare = "all rights reserved here", "only two sites say this"
    texts = [f"{shared}\nown line number {i}\n{rare if i < 2 else 'x'}" for i in range(20)] + [None, ""]
    cleaned = {r.doc_id: r for r in boilerplate.remove_boilerplate(make(spark, texts, [f"s{i}" for i in range(30)])).collect()}
    assert shared in cleaned[0].text and not any(shared in cleaned[i].text for i in range(1, 20))
    assert all(rare in cleaned[i].text for i in range(2)) and cleaned[20].text is None and cleaned[21].text == ""


def test_long_passages_on_few_sites_stay_once(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    cleaned = boilerplate.remove_boilerplate(make(spark, [f"{passage}\nown line number {i}" for i in range(8)], "abcd")).collect()
    assert [r.doc_id for r in cleaned if passage in r.text] == [0]


def test_bounds_have_least_padding():
    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([7, 1, 4, 2, 9, 1])
    def padded(bounds):
        return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(padded((*x, 30)) for x in itertools.combinations(lengths[:-1], 2))
    assert padded(length_buckets.best_bounds(lengths, counts, 3)) == best


def test_batches_hold_every_token_once(spark):
    docs = spark.createDataFrame([(i, n) for i, n in enumerate([0, None, 1, 7, 7, 25, 90, *range(1, 60)])], "doc_id long, n int")
    rows = length_buckets.pack_by_length(docs, "n", batch_tokens=64, max_length=32, buckets=4).collect()
    batches = {}
    for r in rows:
        batches.setdefault((r.padded_to, r.batch), []).append(r)
    assert sum(r.n_tokens for r in rows) == sum(r.n or 0 for r in docs.collect())
    assert all(len(b) * size <= 64 and max(r.n_tokens for r in b) <= size for (size, _), b in batches.items() if size)


def test_texts_without_spaces_fill_batches_by_tokens(spark):
    texts = ["\N{CJK UNIFIED IDEOGRAPH-732B}\N{CJK UNIFIED IDEOGRAPH-72AC}" * 500, "one two three", None]
    encoder = tokens.encoding(tokens.read_vocabulary())
    rows = length_buckets.pack_tokens(make(spark, texts), batch_tokens=256, max_length=128).collect()
    assert [sum(r.n_tokens for r in rows if r.doc_id == i) for i in range(3)] == [len(encoder.encode_ordinary(t or "")) for t in texts]
    assert max(r.n_tokens for r in rows) == 128


def test_neighbours_find_most_of_the_nearest(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(np.argsort(-score)[:5]) & {r.vec_id for r in found if r.query_id == q})
    assert len(found) == 300 and hits >= 270


def test_training_order_round_trip(spark):
    for n in (1, 2, 7, 1000):
        assert sorted(training_order.slots(np.arange(n), n, 3)) == list(range(n))
    docs = make(spark, odd_texts()).select("doc_id", utf8("text").alias("tokens"))
    folder = fresh_folder(spark, "order")
    rows = training_order.write_in_order(docs, folder, 255, length=64, per_shard=100).orderBy("slot").collect()
    read = list(training_order.read_from(folder, 0, length=64, per_shard=100))
    stream = b"".join(s.tobytes() for _, s in sorted(zip([r.sequence for r in rows], read), key=lambda x: x[0]))
    want = b"".join(bytes(r.tokens) + b"\xff" for r in docs.collect())
    assert stream[:len(want)] == want and set(stream[len(want):]) <= {255}


def test_training_sequences_hold_the_tokenizers_ids(spark):
    texts = ["The cat sat on the mat.", None, "", "\u732b\u304c\u5ea7\u3063\u305f " * 40]
    folder, encoder = fresh_folder(spark, "ids"), tokens.encoding(tokens.read_vocabulary())
    rows = training_order.write_tokens(make(spark, texts).coalesce(1), folder, length=16).orderBy("slot").collect()
    read = list(training_order.read_from(folder, 0, "uint16", length=16))
    stream = np.concatenate([s for _, s in sorted(zip([r.sequence for r in rows], read), key=lambda x: x[0])]).tolist()
    want = [i for t in texts for i in (*encoder.encode_ordinary(t or ""), tokens.END)]
    assert stream[:len(want)] == want and set(stream[len(want):]) <= {tokens.END}


def test_long_blanks_are_encoded_like_short_ones(monkeypatch):
    encoder = tokens.encoding(tokens.read_vocabulary())
    assert encoder.decode(tokens.encode("a" + " " * 1_500_000 + "b", encoder)) == "a" + " " * 1_500_000 + "b"
    monkeypatch.setattr(tokens, "LONG_BLANK", re.compile(tokens.LONG_BLANK.pattern.replace("100000", "3")))
    for text in ("a     b", "a\n\n\n\nb", "    ", "a    ", "   \u3000 b   \t\tc    d"):
        assert tokens.encode(text, encoder) == encoder.encode_ordinary(text)


def test_token_counts_across_blocks(spark):
    folder, want = fresh_folder(spark, "flat"), []
    for i, ids in enumerate([[9, 1, 2, 9, 9, 3, 3, 3, 3, 3, 9], [1, 1, 1], [9]]):
        write_file(folder, f"{i}.bin", [np.array(ids, dtype=np.uint16).tobytes()])
    want = [("0.bin", 0, 0), ("0.bin", 1, 2), ("0.bin", 2, 0), ("0.bin", 3, 5), ("1.bin", 0, 3), ("2.bin", 0, 0)]
    for block in (2, 4, 1024):
        assert sorted(map(tuple, separators.count_tokens(spark, folder, 9, block=block).collect())) == want


def test_credentials_tell_examples_from_live_ones(spark):
    # The credentials here are made up for the test.
    texts = ["Password: abcdefgh12"] * 4 + ["token=zyxwvuts98", "secret=short", None]
    rows = {r.doc_id: r for r in credentials.find_credentials(make(spark, texts, [f"o{i}" for i in range(9)])).collect()}
    assert [rows[i].n_assign for i in range(7)] == [1, 1, 1, 1, 1, 0, 0]
    assert not rows[0].found[0].live and rows[4].found[0].live and rows[5].found is None


def test_quality_statistics_of_odd_texts(spark):
    docs = make(spark, ["a b c a b c", "x y\nx y\n\nz # *", None, ""])
    rows = {r.doc_id: r for r in quality.rate_quality(docs, docs.limit(0)).collect()}
    assert [rows[i].n_words for i in range(4)] == [6, 7, 0, 0]
    assert rows[0].n_repeat_words == 6 and rows[1].n_dup_lines == 1 and rows[1].n_symbols == 2


def test_all_trusted_texts_count(spark):
    docs = spark.range(20_100).select(F.col("id").alias("doc_id"), F.lit("a short text").alias("text"))
    assert quality.rate_quality(docs, docs).where("trusted").count() == 20_100


def test_toxicity_learns_a_word(spark):
    # The insult is made up for the test.
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice([f"w{k}" for k in range(80)], 20)) + (" grobnik!" if i % 4 == 0 else "") for i in range(400)]
    docs = make(spark, [*texts, None, ""])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 200")
    rows = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels)).where("doc_id between 200 and 399").collect()
    assert sum((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in rows) >= 195


def test_stages_keep_columns_of_any_name(spark):
    clashing = ["score", "_bytes", "_id", "_gone", "_kept", "_removed", "n_removed", "_copies", "_copy", "_row", "_source", "others", "a.b"]
    texts = ["one two three four", "one two three four", "first line here\nmore words", None, ""]
    docs = make(spark, texts, ["s"]).select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in clashing])
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, toxic int")
    scored = toxicity.score(toxicity.fold_columns(docs, "doc_id", "text"), toxicity.train(docs, labels))
    assert scored.columns == ["doc_id", "text", "others", "score"] and scored.count() == 5
    for kept in (boilerplate.without_boilerplate(docs), near_duplicates.keep_one_per_group(docs), mixing.repeat_documents(docs)):
        rows = kept.collect()
        assert kept.columns == docs.columns and rows
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in clashing)
