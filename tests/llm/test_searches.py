"""Lexical search, phrase mining and exact vector search against brute-force versions.

All rows are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import collocations, hat_trie, lexical_search, threshold_search

WORDS = [a + b for a in "bcdfg" for b in ("a", "el", "IN", "é", "9")]


def _texts():
    rng = random.Random(11)
    texts = ["".join(w + rng.choice([" ", " ", " ", ", ", "\n", "\t", "-"]) for w in rng.choices(WORDS, range(25, 0, -1), k=rng.randint(1, 80)))
             for _ in range(200)]
    return [*texts, texts[0], texts[0], None, "", " ,.!", "中文 中文", "ba " * 30_000, "z" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "und", "é"][i % 4], -1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int").repartition(3)


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranked(texts, items, k):
    terms = {i: Counter(_terms(t)) for i, t in texts}
    n_docs, n_all = sum(map(bool, terms.values())), sum(sum(c.values()) for c in terms.values())
    df = Counter(t for c in terms.values() for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for i, own in terms.items():
            m = 10 + 90 * sum(own.values()) * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in set(_terms(text)) if t in own)
            scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]) if s < 0]
    return sorted(out)


def test_lexical_search(spark, docs, monkeypatch):
    items = {1: "ba bel, B9; ba", 2: "中文", 3: "fé-gé nothing", 4: None, 5: "?", 7: "z" * 50_000, 8: " ".join(WORDS)}
    rows = [(i, t, "clash") for i, t in items.items()]
    table = spark.createDataFrame(rows, "item_id int, text string, doc_id string")
    want = _ranked(list(enumerate(_texts())), items, 10)
    assert len(want) > 30 and sorted(map(tuple, lexical_search.search(docs, table).collect())) == want
    for name, value in {"MOST_ITEMS": 2, "CELLS": 64, "PIECE_BYTES": 3000}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert sorted(map(tuple, lexical_search.search(docs, table).collect())) == want
    # Items with one id are one item; documents without an id are found too.
    both = lexical_search.search(docs.withColumn("doc_id", F.lit(None).cast("bigint")), table.where("item_id < 3").withColumn("item_id", F.lit(None)))
    assert [r["rank"] for r in both.orderBy("rank").collect()] == list(range(1, 11)) and both.where("doc_id is not null").isEmpty()


def _phrases(rows, least):
    counts = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", [Counter(), Counter(), Counter()])
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for k in range(3):
                own[k].update(zip(*(words[i:] for i in range(k + 1))))
    out = []
    for lang, own in counts.items():
        longer = Counter()
        for phrase, a in own[2].items():
            for part in (phrase[:2], phrase[1:]):
                longer[part] = max(longer[part], a)
        found = []
        for phrase, a in [*own[1].items(), *own[2].items()]:
            if a >= least and not (longer[phrase] >= least and 100 * longer[phrase] >= 50 * a):
                cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(phrase))
                        for l, r in [(own[k - 1][phrase[:k]], own[len(phrase) - k - 1][phrase[k:]])]]
                score, _, l, r = min(cuts)
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        n = sum(own[0].values())
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:40])]
    return sorted(out)


def test_collocations(docs, monkeypatch):
    want = _phrases([(r.text, r.lang) for r in docs.collect()], 5)
    assert len({w[0] for w in want}) == 3 and any(w[2].count(" ") == 2 for w in want)
    assert sorted(map(tuple, collocations.collocations(docs, 5, 40).collect())) == want
    # Bit tables that let nearly everything through, and tries that spill and forget all the time.
    monkeypatch.setattr(collocations, "FILTER_BITS", 7)
    monkeypatch.setattr(hat_trie.HatTrie.__init__, "__defaults__", (20, 100))
    assert sorted(map(tuple, collocations.collocations(docs, 5, 40).collect())) == want


def test_trie_counts_what_it_spills():
    rng = np.random.RandomState(1)
    trie, counts, n_runs = hat_trie.HatTrie(3, burst=50, limit=600), Counter(), 0
    phrases = (rng.zipf(1.5, (5000, 3)) % 30).astype(np.int64)

    def take(runs):
        nonlocal n_runs
        for rows, times in runs:
            assert sorted(map(tuple, rows.tolist())) == list(map(tuple, rows.tolist()))
            n_runs += 1
            for row, n in zip(rows.tolist(), times.tolist()):
                counts[tuple(row)] += n

    for begin in range(0, 5000, 250):
        take(trie.add(phrases[begin:begin + 250]))
    assert n_runs > 3 and len(trie.containers) > 5
    take(trie.runs())
    assert counts == Counter(map(tuple, phrases.tolist()))


def _products(rows, k):
    usable = [(i, math_rows) for i, math_rows in rows if math_rows is not None and all(c is not None and math.isfinite(c) for c in math_rows)]
    whole = [(i, [math.floor(256 * c) for c in v]) for i, v in usable]
    out = []
    for place, (query, q) in enumerate(whole):
        if query is not None and query % 5 == 0:
            others = sorted((-sum(a * b for a, b in zip(q, v)), i is None, i or 0) for at, (i, v) in enumerate(whole) if at != place and len(v) == len(q))
            out += [(query, rank + 1, None if none else i, -s) for rank, (s, none, i) in enumerate(others[:k])]
    return sorted(out, key=str)


def test_largest_products(spark, monkeypatch):
    rng = np.random.RandomState(4)
    centres = rng.normal(size=(6, 8))
    x = centres[rng.randint(0, 6, 300)] + rng.normal(size=(300, 8)) * 0.2
    x[40:120] = x[40]  # copies
    x[120:130] *= 5
    rows = [*enumerate(x.tolist()), (300, [0.0] * 8), (305, None), (310, [float("nan")] * 8), (315, [None] + [1.0] * 7), (320, []), (325, []),
            (330, [1.0, -2.0]), (335, [0.5, 0.001]), (None, x[5].tolist()), (5, x[5].tolist()), (40, x[41].tolist())]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id bigint, embedding array<double>, score int").repartition(3)
    want = _products(rows, 5)
    for block in (4096, 25):
        monkeypatch.setattr(threshold_search, "BLOCK", block)
        monkeypatch.setattr(threshold_search, "MEET", block)
        got = threshold_search.best_products(table, F.col("vec_id") % 5 == 0).collect()
        assert sorted(map(tuple, got), key=str) == want


def test_threshold_stops_early():
    rng = np.random.RandomState(7)
    rows = rng.randint(-100, 100, (4000, 3)).astype(np.int64)
    lists = threshold_search.SortedLists(rows, np.arange(4000))
    read, score = [], lists.scores
    lists.scores = lambda which, query: read.append(len(rows[which])) or score(which, query)
    for query in rng.randint(-100, 100, (20, 3)):
        found, scores = lists.search(query, 4)
        want = np.lexsort((np.arange(4000), -(rows @ query)))[:4]
        assert found.tolist() == want.tolist() and scores.tolist() == (rows @ query)[want].tolist()
    assert sum(read) < 20 * 4000 / 4


def test_empty_tables(docs):
    none = docs.limit(0)
    assert lexical_search.search(none, docs.selectExpr("doc_id item_id", "text").limit(3)).count() == 0
    assert lexical_search.search(docs, none.selectExpr("doc_id item_id", "text")).count() == 0
    assert collocations.collocations(none).count() == 0
    assert threshold_search.best_products(none.selectExpr("doc_id vec_id", "array(1.0D) embedding"), F.lit(True)).count() == 0
