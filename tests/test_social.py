"""Post-feed jobs against plain-Python versions of the same rules."""

import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import NO_TAG, post_tokens
from tessera.operators import author_groups as by_words
from tessera.plans import social
from tessera.sources import feed
from tests import brute_posts


def _feed_rows(folder):
    return duckdb.sql(f"select src_file, line_no, received_at, raw from '{folder}/feed_lines.parquet'").fetchall()


def _groups(folder):
    return dict(duckdb.sql(f"select user_id, group_id from '{folder}/author_groups.parquet'").fetchall())


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd, sf001):
    return odd if request.param == "odd" else sf001


@pytest.fixture(scope="module")
def expected_posts(folder):
    return brute_posts.posts(_feed_rows(folder))


def test_posts_ingest_matches_python_rules(spark, folder, expected_posts):
    got = social.posts_ingest(spark, folder).collect()
    assert len(got) == len(expected_posts)
    for r in got:
        user_id, text, is_repost = expected_posts[r.post_id]
        assert (r.user_id, r.text, r.is_repost) == (user_id, text, is_repost)
    assert all(r.created_at is not None for r in got[:50])


def test_rejected_and_valid_lines_partition_the_feed(spark, odd):
    from tessera.sources.feed import rejected_lines, valid_post_lines
    lines = social.feed_lines(spark, odd)
    n_distinct_lines = lines.select("src_file", "line_no").distinct().count()
    valid = valid_post_lines(lines).select("src_file", "line_no").distinct().count()
    rejected = rejected_lines(lines).count()
    assert valid + rejected == n_distinct_lines
    reasons = {r.reason for r in rejected_lines(lines).select("reason").distinct().collect()}
    assert {"not_json_object", "direct_message", "not_a_post"} <= reasons


# Made-up feed lines for this test: each field of the post rule in a wrong JSON type, null-valued
# and absent keys, non-objects, broken JSON, and two valid posts (one a repost).
TYPE_EDGE_LINES = [
    '{"id_str": 123, "text": "x", "user": {"id_str": "u1"}}',
    '{"id_str": "1", "text": ["x"], "user": {"id_str": "u1"}}',
    '{"id_str": "1", "text": "x", "user": {"id_str": 7}}',
    '{"id_str": true, "text": "x", "user": {"id_str": "u1"}}',
    '{"id_str": {"n": 1}, "text": "x", "user": {"id_str": "u1"}}',
    '{"id_str": "3", "text": "x", "user": "u1"}',
    '{"id_str": "4", "text": null, "user": {"id_str": "u1"}}',
    '{"id_str": null, "text": "x", "user": {"id_str": "u1"}}',
    '{"recipient": null, "id_str": "6", "text": "x", "user": {"id_str": "u1"}}',
    '{"id_str": "7", "user": {"id_str": "u1"}}',
    '[{"id_str": "8", "text": "x", "user": {"id_str": "u1"}}]',
    '"just a string"',
    '{"id_str": "9", "text": "x", ',
    '',
    '{"id_str": "2", "text": "caf\\u00e9", "user": {"id_str": "u2"}, "retweeted_status": {"id_str": "1"}}',
    '{"id_str": "5", "text": " y ", "user": {"id_str": "u3"}, "retweeted_status": null}',
]


def test_post_rule_checks_json_types(spark):
    from tessera.sources.feed import ingest_posts
    rows = [("f", i, None, raw) for i, raw in enumerate(TYPE_EDGE_LINES)]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, received_at timestamp, raw string")
    got = {r.post_id: (r.user_id, r.text, r.is_repost) for r in ingest_posts(lines).collect()}
    assert got == brute_posts.posts(rows)
    assert got == {"2": ("u2", "caf\u00e9", True), "5": ("u3", " y ", False)}


def test_lines_are_checked_once_and_stay_in_their_array(spark):
    lines = spark.createDataFrame([("f", 1, None, "{}")], "src_file string, line_no long, received_at timestamp, raw string")
    plan = feed.valid_post_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 2  # to write the mark and to compare it
    assert "$[0], VariantType" not in plan


def test_distinct_authors(spark, folder, expected_posts):
    row = social.distinct_authors(spark, folder).collect()[0]
    assert row.n_posts == len(expected_posts)
    assert row.n_users == len({v[0] for v in expected_posts.values()})
    approx = social.distinct_authors_approx(spark, folder).collect()[0].n_users_approx
    assert abs(approx - row.n_users) <= 0.05 * row.n_users


def test_posts_per_group_and_ungrouped(spark, folder, expected_posts):
    groups = _groups(folder)
    expected = Counter(groups.get(u, 7) for u, _, _ in expected_posts.values())
    got = {r.group_id: r.n_posts for r in social.posts_per_group(spark, folder).collect()}
    assert got == dict(expected)
    ungrouped = social.ungrouped_author_posts(spark, folder).count()
    assert ungrouped == expected.get(7, 0)


def test_entities_and_tokens(spark, folder, expected_posts):
    cleaned = {r.post_id: r.clean_text for r in social.clean_post_entities(spark, folder).collect()}
    for pid, (_, text, _) in expected_posts.items():
        assert cleaned[pid] == brute_posts.clean_entities(text), pid
    got = defaultdict(list)
    for r in social.tokenize_posts(spark, folder).collect():
        got[r.post_id].append((r.pos, r.token))
    for pid, (_, text, _) in expected_posts.items():
        expected = brute_posts.tokens(brute_posts.clean_entities(text))
        assert [t for _, t in sorted(got.get(pid, []))] == expected, pid


def test_entity_literals(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import resolve_html_entities
    cases = {
        "a &#38;lt; b": "a < b",
        "&amp;&lt;&bogus;&#1114112;&#8230;": " and <&bogus;&#1114112;…",
        "&Aacute;&aacute;&AACUTE;": "Áá&AACUTE;",
        "no entity": "no entity",
        "&#128512; &#0065;": "\U0001F600 A",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", resolve_html_entities(F.col("t")).alias("c")).collect())
    assert got == cases


def test_token_literals(spark):
    from pyspark.sql import functions as F
    from tessera.functions.text import post_tokens
    texts = [
        "Call +1 (555) 019-3431 now :-) or :D HTTP://Ex.COM/A?b=1 <b>Bold</b> @Some_One #Tag-it",
        "don't-stop café 3.14 -2,5 hello_world ... . . end… 東京 \U0001F600",
        "8D d: ;) x",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.tok for r in df.select(post_tokens(F.col("t")).alias("tok")).collect()]
    assert got == [brute_posts.tokens(t) for t in texts]


def test_tokens_with_and_without_marks(spark):
    texts = ["Plain Words", "a < B", "<b>Bold</b> < C", f"{NO_TAG} < D", "ÉTÉ :D http://X.y/Z", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r[0] for r in df.orderBy("i").select(post_tokens(F.col("text"))).collect()]
    assert got == [["plain", "words"], ["a", "<", "b"], ["<b>", "bold", "</b>", "<", "c"], [NO_TAG, "<", "d"],
                   ["été", ":D", "http://X.y/Z"], [], None]


def test_lower_case_tokens_skip_the_case_pattern(spark):
    plan = spark.range(1).select(post_tokens(F.col("id").cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"= lower\(.*\) OR RLIKE\(", plan)


def test_reach_popularity_and_sets(spark, folder, expected_posts):
    users_of = defaultdict(set)
    sets = defaultdict(set)
    for _, (user, text, _) in expected_posts.items():
        for tok in brute_posts.tokens(brute_posts.clean_entities(text)):
            users_of[tok].add(user)
            sets[user].add(tok)
    reach = {r.token: r.n_users for r in social.token_reach(spark, folder).collect()}
    assert reach == {t: len(u) for t, u in users_of.items()}
    got_sets = {r.user_id: r.tokens for r in social.author_token_sets(spark, folder).collect()}
    assert got_sets == {u: sorted(s) for u, s in sets.items()}

    min_users = 5
    ranked = sorted(((-len(u), t) for t, u in users_of.items() if len(u) >= min_users))
    pop = social.popular_tokens(spark, folder, min_users=min_users).collect()
    assert [(r.rank, r.token) for r in pop] == [(i + 1, t) for i, (_, t) in enumerate(ranked[:20])]
    assert all(r.n_popular == len(ranked) for r in pop)


def test_group_token_popularity(spark, folder, expected_posts):
    import math
    groups = _groups(folder)
    users_of = defaultdict(set)
    for _, (user, text, _) in expected_posts.items():
        for tok in brute_posts.tokens(brute_posts.clean_entities(text)):
            users_of[tok].add(user)
    min_users = 5
    rows = defaultdict(list)
    for tok, users in users_of.items():
        if len(users) < min_users:
            continue
        per_group = Counter(groups.get(u, 7) for u in users)
        for g, n in per_group.items():
            rows[g].append((-math.log2(n / len(users)), tok, n, len(users)))
    expected = set()
    for g, lst in rows.items():
        for rank, (neg, tok, n, total) in enumerate(sorted(lst)[:10], start=1):
            expected.add((g, rank, tok, n, total))
    got = social.group_token_popularity(spark, folder, min_users=min_users).collect()
    assert {(r.group_id, r.rank, r.token, r.n_group_users, r.n_users) for r in got} == expected
    assert all(r.score <= 0 for r in got)


def test_author_group_prediction(spark, folder, expected_posts):
    groups, authors = _groups(folder), {user for user, _, _ in expected_posts.values()}
    got = {r.user_id: r for r in social.author_group_prediction(spark, folder).collect()}
    assert got.keys() == authors
    train = Counter(r.group_id for r in got.values() if r.split == "train")
    for user, r in got.items():
        assert r.group_id == groups.get(user) and (r.split == "new") == (user not in groups) and r.predicted in train
    test = [r for r in got.values() if r.split == "test"]
    wrong = sum(r.predicted != r.group_id for r in test)
    assert wrong < sum(r.group_id != train.most_common(1)[0][0] for r in test)


def test_prediction_ignores_test_groups(spark):
    # Made-up authors: two groups with words of their own, one author without words, one of an unseen group.
    rows = [(f"u{i}", i % 2 * 3, "train" if i < 40 else "test") for i in range(60)]
    words = [(f"u{i}", f"{w}{i % 2}") for i in range(60) for w in "abc"]
    tokens = by_words.author_features(spark.createDataFrame([*words, *words], "user_id string, token string"))

    def predicted(authors):
        return {r.user_id: r.predicted for r in by_words.predict_groups(
            spark.createDataFrame([*authors, ("silent", 5, "test")], "user_id string, group_id int, split string"), tokens).collect()}

    want = {**{u: g for u, g, _ in rows}, "silent": 0}
    assert predicted(rows) == want
    assert predicted([(u, g if s == "train" else 6, s) for u, g, s in rows]) == want
    assert set(predicted([(u, g, "test") for u, g, _ in rows]).values()) == {None}
    assert set(predicted([r for r in rows if r[1] == 3]).values()) == {3}
