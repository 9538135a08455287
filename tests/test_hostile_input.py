"""Odd and oversized input, made up for these tests: it must give the defined result and not fail."""

import datetime as dt
import time

from pyspark.sql import functions as F

from tessera.functions.text import post_tokens, resolve_html_entities
from tessera.plans import classification
from tessera.sources.delimited import COVER_LAYOUT, PARTICLE_LAYOUT, parse_fields, parse_labeled, strip_carriage_return
from tessera.sources.feed import classify_lines, valid_post_lines


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t"))).first()[0]


def test_long_urls_and_dots(spark):
    url = "http://a.b/" + "x%20" * 50_000
    assert _one(spark, url, post_tokens) == [url]
    assert _one(spark, "." * 200_000, post_tokens) == ["." * 200_000]
    assert _one(spark, "a. . .b.", post_tokens) == ["a", ". . .", "b", "."]


def test_entities(spark):
    assert _one(spark, "&#0000000065;&#65279;&#0;&#99999999999;", resolve_html_entities) == "A﻿\0&#99999999999;"


def test_only_whole_objects_are_posts(spark):
    post = '{"id_str":"1","id_str":"2","user":{"id_str":"7"},"text":"hi"}'
    lines = [post, post + " junk", post + post, post + "]", post + "," + post, "3", "", None]
    rows = [("f", i, None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "src_file string, line_no bigint, received_at timestamp, raw string")
    got = {r.line_no: (r.reason, r.post) for r in
           classify_lines(df).select("line_no", "reason", F.col("_p.id_str").alias("post")).collect()}
    assert got[0] == (None, "2")
    assert all(got[i][0] == "not_json_object" for i in range(1, len(lines)))


def test_nothing_may_follow_a_post(spark):
    # Made-up lines: a post, and the same with text after it that could close the array it is parsed in.
    post = '{"id_str": "1", "text": "x", "user": {"id_str": "u"}}'
    rows = [("f", i, None, post + rest) for i, rest in enumerate(["", " ", ',"end"', ',"end",5', ',"end",null', ',"end"]', "]", ",1"])]
    lines = spark.createDataFrame(rows, "src_file string, line_no long, received_at timestamp, raw string")
    assert [r.line_no for r in valid_post_lines(lines).orderBy("line_no").collect()] == [0, 1]


def test_time_grows_with_the_text(spark):
    start = time.monotonic()
    for piece in ("<", "#", "< a ", "#a "):
        tokens = _one(spark, "<b> ):< " + piece * 200_000, post_tokens)
        assert tokens[:3] == ["<b>", "):<", piece[0]] and len(tokens) > 200_000
    assert time.monotonic() - start < 30
    assert _one(spark, "a \uFDD0 < <b", post_tokens) == ["a", "\uFDD0", "<", "<", "b"]


def test_line_ends_and_labels(spark):
    assert _one(spark, "a\r\r", strip_carriage_return) == "a\r"
    cells = [",".join(["1"] * 54 + [label]) for label in ("2", "0", "8", "2\r", "2\n")]
    reasons = [r.reason for r in parse_labeled(spark.createDataFrame([(c,) for c in cells], "line string"), COVER_LAYOUT).collect()]
    assert reasons == [None, "bad_label", "bad_label", "bad_number", "bad_number"]
    event = spark.createDataFrame([(",".join(["3"] * 29),)], "line string")
    assert parse_labeled(event, PARTICLE_LAYOUT).first().reason == "bad_label"


def test_time_without_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        line = spark.createDataFrame([("2020-03-08 02:30:00.000000",)], "line string")
        assert parse_fields(line, [("time", "timestamp", 1)]).first().time == dt.datetime(2020, 3, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cover_names(spark, sf001):
    rows = classification.cover_classes_named(spark, sf001).collect()
    assert {r.label: r.name for r in rows}[7] == "Krummholz"
    assert abs(sum(r.pct for r in rows) - 100) < 1e-9
