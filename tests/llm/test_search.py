"""Lexical search and near-duplicate vectors against comparing everything; all data is made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from tillwise.llm import flatgraph, language, lexical

TERMS = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def split(text):
    return re.findall(TERMS, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [8_000_000, 300])
def test_ranks_equal_those_of_scoring_every_document(spark, block_bytes):
    rng = random.Random(3)
    words = ["été", "x1", *(f"w{i}" for i in range(60))]
    word = lambda: words[min(61, int(rng.expovariate(0.08)))]
    texts = [(i, " ".join(word() for _ in range(rng.randint(1, 80)))) for i in range(400)]
    texts += [(i, texts[7][1]) for i in range(400, 600)]  # a third of equal texts
    texts += [(600, None), (601, ""), (602, "... !"), (603, "ÉTÉ Été été W1-w1"), (None, "w1 w2"), (604, "w5 " * 30_000)]
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 90)))) for i in range(12)] + [(12, None), (13, "?"), (14, "unheardof"), (3, "w1 w1 w2")]
    docs = spark.createDataFrame([(*t, 9) for t in texts], "doc_id long, text string, score long").repartition(3)
    found = lexical.rank_documents(docs, spark.createDataFrame(items + items[:1], "item_id long, text string"), block_bytes=block_bytes)
    got = sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())
    counts = [(i, Counter(split(t))) for i, t in texts]
    full = sum(bool(c) for _, c in counts)
    length = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * full // length
            score = sum(floor(1000 * log((2 * full + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text) if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        wanted += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)]
    assert got == sorted(wanted)
    assert found.select("score").count() == len(wanted)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank_documents(docs.limit(0), items).count() == lexical.rank_documents(docs, items.limit(0)).count() == 0


def all_links(rows, within):
    units = {}
    for at, (_, v) in enumerate(rows):
        v = np.array([np.nan if x is None else x for x in v or [0.0]], float)
        if np.isfinite(v).all() and v.any():
            v = v / np.abs(v).max()
            units[at] = v / np.linalg.norm(v)
    links = {at: [b for b in units if at in units and b != at and units[at] @ units[b] >= within] for at in range(len(rows))}
    least = [r[0] for r in rows]
    for _ in rows:
        least = [min([least[at], *(least[b] for b in links[at])]) for at in range(len(rows))]
    return [(rows[at][0], len(links[at]), least[at], rows[at][0] == least[at]) for at in range(len(rows))]


@pytest.mark.parametrize("shard_rows", [2048, 60])
def test_linked_vectors_equal_those_of_all_pairs(spark, shard_rows):
    rng = np.random.default_rng(8)
    rows = [rng.normal(size=12) for _ in range(150)]
    rows += [rows[3] + rng.normal(0, 0.08, 12) for _ in range(120)]  # a third of near copies, in one group
    rows += [rows[9]] * 60 + [2 * rows[9]]  # equal and longer copies
    for _ in range(12):  # a chain
        rows.append(rows[-1] + rng.normal(0, 0.25, 12))
    rows = [(i + 1, v.tolist()) for i, v in enumerate(rows)]
    rows += [(900, None), (901, []), (902, [0.0] * 12), (903, [1.0, None] * 6), (904, [float("nan")] * 12), (905, [float("inf")] * 12), (906, [1e300] * 12), (907, [1e-300] * 12)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, n_links int")
    found = flatgraph.near_duplicate_vectors(table, shard_rows=shard_rows)
    assert sorted(tuple(r) for r in found.select("vec_id", "n_links", "component_id", "kept").collect()) == sorted(all_links(rows, 0.95))


def test_linked_vectors_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert flatgraph.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    none = flatgraph.near_duplicate_vectors(spark.createDataFrame([(1, None)], schema)).first()
    assert (none.n_links, none.component_id, none.kept) == (0, 1, True)
    rows = [(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0]), (7, [0.0, 1.0])]  # repeated, without id, shorter
    found = flatgraph.near_duplicate_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found) == [(0, 2, 5), (5, 2, 5), (5, 2, 5), (7, 0, 7)]


def test_labels_of_many_languages():
    scores = np.zeros((3, 200), np.float32)
    scores[[0, 1, 2], [150, 150, 199]] = 9
    assert language.label_words(scores, np.array([2, 1]), 1.0).tolist() == [150, 150, 199]
