"""Acoustic record parsing against a plain-Python parser, and the repeatable connection sample."""

import datetime as dt
import math
import re

import duckdb
import pytest

from tessera.plans import acoustic
from tessera.sources.delimited import parse_acoustic, parse_double

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}")
FLAGS = ["tpws1", "md1", "fd1", "tpws2", "md2", "fd2", "tpws3", "md3", "fd3"]


def _double(text):
    if DECIMAL.fullmatch(text):
        return float(text)
    if text.lower() == "nan":
        return math.nan
    raise ValueError(text)


def _acoustic(line):
    f = line.split(",")
    if len(f) != 318 or not TIME.fullmatch(f[0]) or not re.fullmatch(r"[+-]?[0-9]+", f[4]):
        return None
    try:
        time = dt.datetime.strptime(f[0], "%Y-%m-%d %H:%M:%S.%f")
        numbers = [_double(x) for x in f[5:309]]
    except ValueError:
        return None
    bout = int(f[4])
    if not -2**31 <= bout < 2**31 or any(x not in ("0", "1") for x in f[309:]):
        return None
    numbers = [None if math.isnan(x) else x for x in numbers]
    return (time, f[1], f[2], f[3], bout, numbers[0], tuple(numbers[1:203]), tuple(numbers[203:304]),
            *[x == "1" for x in f[309:]])


def _rows(df):
    cols = ["time", "species", "site", "rec_no", "bout_i", "peak2peak", "msn", "msp", *FLAGS]
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect()),
                  key=repr)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_acoustic_matches_python(spark, name, odd, sf001):
    folder = {"odd": odd, "sf0.01": sf001}[name]
    lines = [r[0] for r in duckdb.sql(f"select line from '{folder}/acoustic_lines.parquet'").fetchall()]
    expected = sorted((p for p in map(_acoustic, lines) if p is not None), key=repr)
    assert _rows(acoustic.acoustic_ingest(spark, folder)) == expected


def test_acoustic_edge_lines(spark, odd):
    # Made-up variants of a real line for this test: nan values, a bad flag, a bad time, a
    # non-decimal number and a padded number.
    base = duckdb.sql(f"select line from '{odd}/acoustic_lines.parquet' where len(string_split(line, ',')) = 318 "
                      f"limit 1").fetchall()[0][0].split(",")

    def variant(**changes):
        f = list(base)
        for i, v in changes.items():
            f[int(i[1:])] = v
        return ",".join(f)

    lines = [variant(), variant(f5="nan", f10="NaN"), variant(f310="2"), variant(f0="2020-01-01 00:00:00"),
             variant(f6="1.5d"), variant(f7=" 1.5"), variant(f8="Infinity"), variant(f4="1.0"), variant(f9="-.5e-3")]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = parse_acoustic(df).where("reason is null")
    expected = sorted((p for p in map(_acoustic, lines) if p is not None), key=repr)
    assert len(expected) == 3
    assert _rows(parsed) == expected


def test_parse_double_is_decimal_only(spark):
    # Made-up number texts for this test.
    texts = ["1", "-1.5", "+.5", "2.", "1e5", "1.5E-3", "nan", "NaN", "", " 1", "1d", "Infinity", "0x10", "1,0", "e5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_double(df.t).alias("v")).collect()]
    want = [1.0, -1.5, 0.5, 2.0, 1e5, 1.5e-3, "nan", "nan"] + [None] * 7
    for g, w in zip(got, want):
        assert (w == "nan" and math.isnan(g)) or g == w
