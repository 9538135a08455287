"""Classification jobs: parsing against Python, split shares, and the error laws of the sweeps."""

import math
from collections import Counter

import duckdb
import pytest

from tessera.plans import classification as jobs


def _lines(folder, table):
    return [r[0] for r in duckdb.sql(f"select line from '{folder}/{table}.parquet'").fetchall()]


def _parse_cover(line):
    fields = line.split(",")
    if len(fields) != 55:
        return None
    try:
        values = [int(f) for f in fields]
    except ValueError:
        return None
    return float(values[-1]), [float(v) for v in values[:-1]]


def test_cover_parse_matches_python(spark, odd):
    expected = sorted(p for p in map(_parse_cover, _lines(odd, "cover_lines")) if p)
    got = sorted((r.label, list(r.features)) for r in jobs.cover_labeled_features(spark, odd).collect())
    assert got == expected


def test_particle_parse_matches_python(spark, odd):
    expected = []
    for line in _lines(odd, "particle_lines"):
        f = line.split(",")
        if len(f) == 29:
            v = [float(x) for x in f]
            expected.append((v[0], v[1:]))
    got = sorted((r.label, list(r.features)) for r in jobs.particle_labeled_features(spark, odd).collect())
    assert got == sorted(expected)


def test_distribution_and_baseline(spark, sf001):
    dist = jobs.cover_class_distribution(spark, sf001).collect()
    total = sum(r.n for r in dist)
    assert abs(sum(r.pct for r in dist) - 100.0) < 1e-9
    top = min(dist, key=lambda r: r.rank)
    base = {r.task: r for r in jobs.cover_majority_baseline(spark, sf001).collect()}
    assert base["multiclass"].majority == float(top.label)
    assert abs(base["multiclass"].error - (1 - top.n / total)) < 1e-12
    n2 = next(r.n for r in dist if r.label == 2)
    assert abs(base["binary"].error - min(n2, total - n2) / total) < 1e-12


def test_split_is_repeatable_and_near_thirty_percent(spark, sf001):
    a = jobs.cover_train_test_split(spark, sf001)
    rows = a.collect()
    n = len(rows)
    n_test = sum(r.split == "test" for r in rows)
    assert abs(n_test / n - 0.3) <= 4 * math.sqrt(0.21 / n)
    b = jobs.cover_train_test_split(spark, sf001).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b))


@pytest.mark.parametrize("job,depths", [
    (jobs.cover_boosted_depth_sweep, [1, 3, 6, 10]),
    (jobs.cover_forest_depth_sweep, [1, 3, 6, 10, 15, 20]),
    (jobs.particle_boosted_depth_sweep, [1, 3, 6, 10]),
    (jobs.particle_forest_depth_sweep, [1, 3, 6, 10]),
])
def test_sweep_laws(spark, sf001, job, depths):
    rows = job(spark, sf001).collect()
    err = {(r.depth, r.split): r.error for r in rows}
    assert sorted({d for d, _ in err}) == depths
    assert all(0 <= e <= 1 for e in err.values())
    assert err[(depths[-1], "train")] <= err[(depths[0], "train")]


def test_score_rows_match_reported_error(spark, sf001):
    full = {r.split: r.error for r in jobs.cover_boosted_full(spark, sf001).collect()}
    scored = jobs.cover_score_rows(spark, sf001).collect()
    wrong = sum(r.prediction != r.target for r in scored) / len(scored)
    assert abs(wrong - full["test"]) < 1e-12


def test_binary_label_matches_python(spark, odd):
    expected = sorted((float(label == 2), features) for label, features in filter(None, map(_parse_cover, _lines(odd, "cover_lines"))))
    assert sorted((r.target, list(r.features)) for r in jobs.cover_binary_label(spark, odd).collect()) == expected


def test_cover_class_confusion(spark, sf001):
    cells = jobs.cover_class_confusion(spark, sf001).collect()
    assert sorted((r.label, r.predicted) for r in cells) == [(a, b) for a in range(1, 8) for b in range(1, 8)]
    assert all((r.name, r.predicted_name) == (jobs.COVER_NAMES[r.label], jobs.COVER_NAMES[r.predicted]) for r in cells)
    test = Counter(int(r.label) for r in jobs.cover_train_test_split(spark, sf001).collect() if r.split == "test")
    for label in range(1, 8):
        own = [r for r in cells if r.label == label]
        assert sum(r.n for r in own) == test[label]
        assert all(r.share == (pytest.approx(r.n / test[label]) if test[label] else None) for r in own)
    right = sum(r.n for r in cells if r.label == r.predicted)
    assert right > max(test.values())
