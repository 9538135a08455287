"""The operators against brute-force versions, exact round trips and held-out texts.

All rows are made up for these tests; they include nulls, empty and very long texts, repeated rows
and extra columns.
"""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import (bpe, class_model, importance, jobs, mixing, near_vectors, neighbour_graph, overlap_join,
                         repeated_passages, select_k, suffix_array, token_store, web_archive)

DOCS = "doc_id bigint, text string, source string, text_id string, n int"
# Two long words that are letter for letter unlike, but equal to simple polynomial hashes.
MIRRORED = ["".join(pair[bin(i).count("1") % 2] for i in range(2048)) for pair in ("ab", "ba")]
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "el", "in", "or", "ust", "é")]


def _texts() -> list:
    rng = random.Random(4)

    def prose(n):
        return " ".join(rng.choices(WORDS, k=n))

    base = [prose(n) for n in (300, 120, 80, 60, 60)]
    near = [base[0].replace(" ba ", " xx ", 2), base[0] + " one more", base[1] + "\n" + base[2]]
    shared = prose(40)
    odd = [None, "", " \t\n", "a b c", "A B C", "word", "y" * 30_000, "ab " * 4000, "naïve 中文 🙂 it's <|endoftext|> they'll  ", *MIRRORED]
    return base + near + [base[0], base[0].upper(), shared, "x " + shared + " y", shared] + odd


@pytest.fixture(scope="module")
def docs(spark):
    texts = _texts()
    rows = [(i * 3 % 97, t, None if i % 5 == 0 else f"s{i % 4}", "clash", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[1], (None, texts[0], "s1", None, None)], DOCS).repartition(3)


def _local(df):
    return [(r.doc_id, (r.text or "").encode()) for r in df.collect()]


def _smallest(links, ids):
    part = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    return part


def test_jaccard_components(spark, docs):
    known = docs.where("doc_id is not null")
    sets = {}
    for i, text in _local(known):
        words = text.lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = _smallest(links, sets)
    got = overlap_join.jaccard_components(known).collect()
    assert len(got) == known.count() and len(links) > 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert overlap_join.jaccard_components(docs).count() == docs.count()


def test_t_occurrence_in_blocks():
    rng = np.random.RandomState(2)
    sets = [np.unique(rng.randint(0, 40, 30)).astype(np.uint64) for _ in range(60)]
    sizes, late = np.array([len(s) for s in sets]), np.arange(60) % 3 == 0
    similar = [(a, b) for a in range(60) for b in range(a)
               if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))]
    for mask, pairs in ((None, similar), (late, [(a, b) for a, b in similar if late[a] != late[b]])):
        links = overlap_join.t_occurrence(sets, sizes, 60, mask)
        assert _smallest(links, range(60)) == _smallest(pairs, range(60))


def test_repeated_passages(spark, docs):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    first, want = {}, {}
    for i, text in sorted(_local(known)):
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if first.setdefault(text[k:k + 50], i) < i:
                gone[k:k + 50] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want[i] = len(text), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), kept
    got = repeated_passages.remove_repeats(known).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    rest = repeated_passages.without_repeats(docs)
    assert rest.columns == docs.columns and rest.where("text = ''").count() <= 2


def test_suffix_array():
    rng = np.random.RandomState(0)
    for n in (0, 1, 2, 30, 200):
        for letters in (1, 2, 4, 256):
            text = rng.randint(0, letters, n).astype(np.uint8)
            raw = text.tobytes()
            order = suffix_array.suffix_array(text)
            assert order.tolist() == sorted(range(n), key=lambda i: raw[i:])
            shared = suffix_array.common_prefixes(text, order) if n else []
            for a, b in zip(order, order[1:]):
                assert shared[b] == len(os.path.commonprefix([raw[a:], raw[b:]]))


def test_suffixes_sorted_to_a_depth(monkeypatch):
    rng = np.random.RandomState(1)
    for letters in (1, 2, 4, 256):
        text = np.tile(rng.randint(0, letters, 400).astype(np.uint8), 3)
        raw, starts = text.tobytes(), np.flatnonzero(rng.rand(len(text) - 49) < 0.7)
        order = suffix_array.suffix_array(text, starts, 50)
        assert sorted(order.tolist()) == starts.tolist()
        strings = [raw[i:i + 50] for i in order]
        assert strings == sorted(strings)
    # Shards hold each passage many times over; sorting whole texts for them is what takes long.
    monkeypatch.setattr(suffix_array, "_induce", None)
    passage = bytes(range(65, 125))
    part = [np.array([3, 5, 9]), np.zeros(3, np.int32), np.full(3, 60), np.array([7, 7, 8], np.uint64)]
    texts = np.frombuffer(passage + b"-" + passage[1:], np.uint8)
    found = [r for b in repeated_passages._judge_shard(*part, np.array([7, 8], np.uint64), np.full(2, 60), texts) for r in b.to_pylist()]
    assert [(r["doc_id"], np.frombuffer(r["span"], np.int32).tolist()) for r in found] == [(5, [0, 60]), (9, [1, 60])]


def test_bpe_round_trip(spark, docs):
    library = Tokenizer.from_file(jobs.byte_bpe_file())
    encoded = bpe.encode(docs, jobs.byte_bpe_file())
    got = encoded.withColumn("back", bpe.decode(F.col("ids"), jobs.byte_bpe_file())).collect()
    want = sorted((str(i), library.encode(t.decode(), add_special_tokens=False).ids, t.decode()) for i, t in _local(docs))
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.back) for r in got) == want


def test_token_store(spark, docs):
    library = Tokenizer.from_file(jobs.byte_bpe_file())
    known = docs.where("doc_id is not null")
    start, want = 0, []
    for i, text in sorted(_local(known)):
        ids = [*library.encode(text.decode(), add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    manifest = token_store.write_store(known, jobs.byte_bpe_file(), 2)
    assert sorted(map(tuple, token_store.read_store(manifest).collect())) == want
    shard = token_store.Shard(manifest.orderBy("shard").first().path)
    assert (shard.rows(np.arange(10**6, 10**6 + 100)) == -1).all()
    assert token_store.read_store(token_store.write_store(docs, jobs.byte_bpe_file(), 2)).where("doc_id is null").count() == 1


def test_web_archive(spark):
    pages = spark.createDataFrame([(5, "http://a/", "same"), (3, "http://b/ c\r\n", "same"), (9, None, None), (4, "u", ""),
                                   (7, "v", "é" * 700_000), (None, "w", "same")], "page_id bigint, url string, html string")
    index = web_archive.write_archive(pages, "2024-01-01T00:00:00Z")
    got = {r.page_id: r for r in web_archive.read_archive(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        5: ("revisit", 3), 3: ("response", None), 9: ("revisit", 4), 4: ("response", None), 7: ("response", None),
        None: ("revisit", 3)}
    assert got[7].payload.decode() == "é" * 700_000 and got[5].payload_bytes == 4
    assert [r.page_id for r in web_archive.read_archive(index.where("page_id = 7")).collect()] == [7]
    digests = {i: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for i, t in ((5, "same"), (9, ""), (7, "é" * 700_000))}
    assert {i: got[i].payload_digest for i in digests} == digests


def test_class_model_beats_single_words(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSES", 4)
    # Sentences alternate between two groups of words, which only a model of word order can use.
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(WORDS[:36] if k % 2 else WORDS[36:]) for k in range(60))) for i in range(400)]
    got = class_model.score_texts(spark.createDataFrame([*rows, (1000, None)], "doc_id bigint, text string")).collect()
    unseen = [r for r in got if r.held_out]
    assert 30 < len(unseen) < 90
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 10 * len(unseen)
    assert next(r for r in got if r.doc_id == 1000).n_tokens == 1


def test_class_model_places_every_word(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLASSES", 4)
    monkeypatch.setattr(class_model, "CLUSTERED", 8)
    monkeypatch.setattr(class_model, "COMMON", 30)
    # Eight frequent words show the order of two groups, which the many others follow too.
    rng = random.Random(1)
    groups = [[f"{g}{i}" for i in range(150)] for g in "ab"]
    weights = [60] * 4 + [1] * 146
    rows = [(i, " ".join(rng.choices(groups[k % 2], weights)[0] for k in range(60))) for i in range(600)]
    got = class_model.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    unseen = [r for r in got if r.held_out]
    # Knowing the group halves the choice at every word: 60 * log10(2) = 18 a text.
    assert sum(r.score - r.base_score for r in unseen) > 15 * len(unseen)
    assert all(r.n_tokens == r.n_known == 61 for r in unseen)


def test_single_word_scores(spark, docs):
    known = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    tokens = {i: [*text.lower().split(), None] for i, text in _local(known)}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    n, v = sum(counts.values()), len(counts)
    assert any(held_out.values())
    for r in class_model.score_texts(known).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(t in counts for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own), rel_tol=1e-9)


def test_importance_weights(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS[:40] if i % 3 else WORDS[20:], k=200)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(0, 60, 2)], "doc_id bigint, good boolean")

    def grams(text):
        words = text.split()
        return [*words, *zip(words, words[1:])]

    raw = Counter(g for t in texts for g in grams(t))
    target = Counter(g for i in range(0, 60, 2) if i % 3 for g in grams(texts[i]))
    share = sum(target.values()) / sum(raw.values())
    share *= float(np.median([target[g] / (n * share) for g, n in raw.items() if n * share >= 20]))
    prior = importance.LEAST_PRIOR + importance.PRIOR * sum(target.values())
    ratios = {g: math.log((target[g] + prior) / (n * share + prior)) for g, n in raw.items()}
    want = [importance.STANDARD_LENGTH * sum(r for r in map(ratios.get, grams(t)) if r < -importance.DEAD_ZONE)
            / (len(grams(t)) + importance.SHORT) for t in texts]
    weight = importance.log_weight(F.col("text"), importance.fit_ratios(docs, labels))
    got = {r.doc_id: r.w for r in docs.select("doc_id", weight.alias("w")).collect()}
    assert min(want) < -100 and np.allclose([got[i] for i in range(60)], want, rtol=1e-3)


def test_few_labels_still_part_documents(spark):
    # One good label: it is in the part used for the fit or in the part that sets the cut.
    rows = [(i, " ".join(random.Random(i).choices(WORDS, k=100)) + (" ###" * 60 if i % 2 else "")) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for good in (0, 2, 4, 6, 8, 10):
        labels = [(good, 1, 0), *((i, 0, 0) for i in range(1, 60, 2))]
        kept = importance.resample(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
        assert kept.where("doc_id % 2 = 1").count() < 15


def test_importance_resampling(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        bad = i % 6 == 0
        words = rng.choices(WORDS, k=rng.randint(30, 300))
        rows.append((i, " ".join(w + "###" if bad else w for w in words), "x"))
        if i % 2 == 0:
            labels.append((i, 0 if bad else 1, 0))
    docs = spark.createDataFrame([*rows, (5000, None, "x")], "doc_id bigint, text string, log_weight string")
    kept = importance.resample(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert not any(i % 6 == 0 for i in ids if i < 900) and len(ids) > 740


def test_mixing(spark, docs):
    got = mixing.taken_words(docs).collect()
    assert len(got) == docs.count() and got[0] is not None
    assert all(r.taken <= 2 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    targets = {(r.source_size, r.target) for r in got}
    assert abs(sum(t for _, t in targets) - 1.5 * total) < 1e-6 * total and all(t <= 2 * s for s, t in targets)
    assert sorted(map(str, got)) == sorted(map(str, mixing.taken_words(docs.repartition(7)).collect()))
    assert mixing.mix(docs).columns == docs.columns


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), "abc"[min(i % 7, 2)]) for i in range(3000)]
    got = mixing.taken_words(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    sizes, taken, source = Counter(), Counter(), {i: s for i, _, s in rows}
    for r in got:
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
    # Weights 3, 1, 2 over 150% of all words; what a source can't give twice over goes to the others.
    left, open_sources, want = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "c": 2}, {}
    while open_sources:
        share = left / sum(open_sources.values())
        full = [s for s, w in open_sources.items() if w * share > 2 * sizes[s]]
        for s in full or list(open_sources):
            want[s] = 2 * sizes[s] if full else open_sources[s] * share
            del open_sources[s]
        left = 1.5 * sum(sizes.values()) - sum(want.values())
    assert all(math.isclose(r.target, want[source[r.doc_id]], rel_tol=1e-9) for r in got)
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)


def test_kth_largest(spark):
    values = [1e300, -5.0, 2.0, 2.0, 2.0, 3.0 + 1e-15, 3.0, 0.0] * 3
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
    for k in (1, 4, 7, 12, 24):
        assert select_k.kth_largest(df, "v", k) == sorted(values)[-k]
    assert select_k.kth_largest(df, "v", 25) is None


def _vectors():
    rng = np.random.RandomState(3)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[0] + rng.normal(size=(60, 16)) * 0.1
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    return x, [*rows, (900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None)]


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL", 40)
    monkeypatch.setattr(near_vectors, "BLOCK", 25)
    x, rows = _vectors()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    want = _smallest(np.argwhere(near).tolist(), range(300))
    got = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    assert near.sum() > 100 and len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id < 900} == {
        i: (near[i].sum(), want[i]) for i in range(300)}
    assert all(r.n_links == 0 and r.kept for r in got if r.vec_id >= 900)


def test_near_vectors_travel_once(spark, monkeypatch):
    x = np.random.RandomState(3).normal(size=(40, 8)).round(1)
    x[1] = x[0] + 0.01
    rows = [(i, x[i % 40].tolist(), 1) for i in range(800)] + [(900, x[0].tolist(), 2)]
    compared, run = [], near_vectors.map_groups
    monkeypatch.setattr(near_vectors, "map_groups", lambda df, *rest: compared.append(df.count()) or run(df, *rest))
    monkeypatch.setattr(near_vectors, "TILE", 7)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.98
    got = near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in got} == {i: near[i % 40].sum() * 20 - 1 for i in range(800)} | {900: 0}
    assert {r.component_id for r in got if r.vec_id % 40 < 2 and r.vec_id < 900} == {0}
    assert compared == [41]  # copies are compared once, for all of them


def test_nearest_vectors(spark):
    x, rows = _vectors()
    got = neighbour_graph.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"),
                                  F.col("vec_id") % 10 == 0).collect()
    ids = np.append(np.arange(300), 903)
    unit = np.vstack([x, x[0]]) / np.linalg.norm(np.vstack([x, x[0]]), axis=1)[:, None]
    hits = 0
    for query in range(0, 300, 10):
        near = unit @ unit[query]
        near[query] = -9
        best = ids[np.lexsort((ids, -near))[:5]]
        hits += len(set(best) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.9 * 150 and {r["rank"] for r in got} == {1, 2, 3, 4, 5}


def test_nearest_vectors_of_every_length(spark):
    rows = [(i, [1.0, float(i), 2.0][:2 + i % 2]) for i in range(12)]
    got = neighbour_graph.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.lit(True), 2).collect()
    assert Counter(r.query_id for r in got) == {i: 2 for i in range(12)}
    assert all(r.query_id % 2 == r.vec_id % 2 for r in got)


def test_nearest_vectors_among_copies(spark, monkeypatch):
    for name, value in {"ANCHORS": 8, "NEIGHBOURS": 12, "BEAM": 32}.items():
        monkeypatch.setattr(neighbour_graph, name, value)
    rng = np.random.RandomState(5)
    centres = rng.normal(size=(20, 16))
    x = np.vstack([np.repeat(centres, 60, axis=0), np.repeat(centres, 60, axis=0) + rng.normal(size=(1200, 16)) * 0.4])
    got = neighbour_graph.nearest(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>"),
                                  F.col("vec_id") % 20 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    hits = 0
    for query in range(0, 2400, 20):
        near = np.round(unit @ unit[query], 12)
        near[query] = -9
        best = np.lexsort((np.arange(2400), -near))[:5]
        hits += len(set(best.tolist()) & {r.vec_id for r in got if r.query_id == query})
    assert hits >= 0.95 * 600


def test_nearest_vectors_where_walks_end_early(spark, monkeypatch):
    # Vectors without any neighbourhoods, and walks that follow only a few of them.
    monkeypatch.setattr(neighbour_graph, "BEAM", 3)
    monkeypatch.setattr(neighbour_graph, "BLOCK", 300)
    x = np.random.RandomState(6).normal(size=(2000, 48))
    got = neighbour_graph.nearest(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id bigint, embedding array<double>"),
                                  F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit[::50] @ unit.T
    near[np.arange(40), np.arange(0, 2000, 50)] = -9
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == {
        (50 * q, rank + 1, v) for q, row in enumerate(np.argsort(-near, axis=1)[:, :5].tolist()) for rank, v in enumerate(row)}


def test_walk_goes_on_to_the_nearest(spark):
    # Each point links only to the next one, a little nearer to the query.
    angles = np.radians([0, *range(170, 10, -10)])
    codes = np.rint(np.column_stack([np.cos(angles), np.sin(angles)]) * 127).astype(np.int8)
    rows = spark.createDataFrame([(i, bytearray(c.tobytes()), i == 0) for i, c in enumerate(codes)],
                                 "node bigint, code binary, is_query boolean")
    graph = spark.createDataFrame([(i, i + 1, 0.0) for i in range(len(codes) - 1)], "node bigint, other bigint, near float")
    found = neighbour_graph.search(rows, graph, np.array([1]), np.array([[-1.0, 0.0]], np.float32))
    assert len(codes) - 1 in {r.node for r in found.collect()}


def test_one_row_of_similar_documents(spark):
    text, other = " ".join(WORDS[:40]), " ".join(WORDS[30:])
    rows = [(3, text), (3, text), (7, text + " more"), (7, other), (9, other), (None, text), (5, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, text), (7, other), (5, None), (8, "")], key=str)


def test_stages_keep_clashing_columns(spark):
    text = " ".join(WORDS[:40])
    names = ["document", "row", "document_row", "spans", "rest", "plan", "hash", "whole", "threshold", "s"]
    schema = "doc_id bigint, text string, source string, n_chars int, " + ", ".join(f"{n} int" for n in names)
    docs = spark.createDataFrame([(i, text + f" {i}" * 30, "x", 0, *range(len(names))) for i in range(3)], schema)
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeated_passages, corpus_pipeline.mix_sources):
        rows = stage(spark, docs, "").collect()
        assert rows and all(r.asDict().keys() == set(docs.columns) and r[4:] == tuple(range(len(names))) for r in rows)


def test_pipeline(spark, tmp_path):
    rng = random.Random(6)
    good = [" ".join(rng.choices(WORDS, k=120)) for _ in range(80)]
    junk = [" ".join(w + "###" for w in rng.choices(WORDS, k=120)) for _ in range(20)]
    texts = [*good, *junk, good[0] + " more", good[1]]
    docs = spark.createDataFrame([(i, t, None, "x", len(t)) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(i, int(i < 80), 0) for i in range(100)], "doc_id bigint, quality int, toxic int")
    for name, rows in (("full", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    got = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    # One source may be taken up to twice, here 1.5 times; junk and copies are gone.
    assert {r.doc_id for r in got} <= set(range(80)) and len({r.doc_id for r in got}) > 70 and 100 < len(got) < 125
    library = Tokenizer.from_file(jobs.byte_bpe_file())
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode(good[r.doc_id], add_special_tokens=False).ids for r in got)
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


@pytest.mark.parametrize("run", [
    overlap_join.jaccard_components, repeated_passages.remove_repeats, class_model.score_texts, mixing.taken_words,
    lambda d: bpe.encode(d, jobs.byte_bpe_file()),
    lambda d: token_store.read_store(token_store.write_store(d, jobs.byte_bpe_file(), 2)),
    lambda d: importance.resample(d, d.selectExpr("doc_id", "1 quality", "0 toxic")),
    lambda d: near_vectors.near_duplicates(d.selectExpr("doc_id vec_id", "array(1.0) embedding", "1 label")),
    lambda d: neighbour_graph.nearest(d.selectExpr("doc_id vec_id", "array(1.0) embedding"), F.lit(True)),
    lambda d: web_archive.read_archive(web_archive.write_archive(d.selectExpr("doc_id page_id", "source url", "text html"), "x")),
])
def test_empty_tables(docs, run):
    assert run(docs.limit(0)).count() == 0


def test_digest_of_kept_bytes(spark, sf0001):
    row = jobs.unrepeated_text(spark, sf0001).where("n_removed = 0").first()
    text = spark.read.parquet(f"{sf0001}/documents.parquet").where(F.col("doc_id") == row.doc_id).first().text
    assert row.kept_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
