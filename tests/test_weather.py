"""Weather-series jobs against numpy versions of the same formulas, plus published literals."""

import math
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import decomposition as dec
from tessera.operators import dependence as dep
from tessera.operators import series as ser
from tessera.plans import weather
from tessera.sources import packed
from tests import brute_weather as bw


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd, sf001):
    return odd if request.param == "odd" else sf001


@pytest.fixture(scope="module")
def expected(folder):
    return bw.series(folder)


def _nan_list(v):
    return [None if math.isnan(x) else float(x) for x in v]


def test_unpack_matches_numpy(spark, folder, expected):
    got = {(r.station, r.measurement, r.year): r for r in weather.unpack_series(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (vals, lat, lon, el) in expected.items():
        r = got[k]
        assert r.vals == _nan_list(vals)
        assert r.n_missing == int(np.isnan(vals).sum())
        assert (r.latitude, r.longitude, r.elevation) == (lat, lon, el)


def test_pack_round_trip(spark, odd):
    packed = weather.pack_series(spark, odd)
    again = ser.unpack_series(packed.withColumns({"latitude": F.lit(0.0), "longitude": F.lit(0.0),
                                                  "elevation": F.lit(0.0)}))
    original = {(r.station, r.measurement, r.year): r.vals for r in weather.series(spark, odd).collect()}
    back = {(r.station, r.measurement, r.year): r.vals for r in again.collect()}
    assert back == original


def test_moments_profile_percentiles_cdf(spark, folder, expected):
    groups = bw.by_measurement(bw.base(expected))
    moments = {r.measurement: r for r in weather.overall_moments(spark, folder).collect()}
    pct = {(r.measurement, r.p): r.value for r in weather.tail_percentiles(spark, folder).collect()}
    approx = {(r.measurement, r.p): r.value for r in weather.tail_percentiles_approx(spark, folder).collect()}
    cdf = {(r.measurement, r.value): (r.n, r.cdf) for r in weather.value_cdf(spark, folder).collect()}
    prof = {(r.measurement, r.pos): r for r in weather.position_profile(spark, folder).collect()}
    for me, items in groups.items():
        x = np.stack([v for _, v in items])
        obs = x[~np.isnan(x)]
        m = moments[me]
        assert m.n_series == len(items) and m.n_values == obs.size
        assert m.mean == pytest.approx(obs.mean(), rel=1e-9)
        assert m.std == pytest.approx(obs.std(), rel=1e-9)
        srt = np.sort(obs)
        for p in (0.001, 0.01, 0.99, 0.999):
            idx = int(np.argmax(np.arange(1, srt.size + 1) >= p * srt.size - 1e-9))
            assert pct[(me, p)] == srt[idx]
            # Tied values share a range of ranks: below = share < v, upto = share <= v.
            below = np.searchsorted(srt, approx[(me, p)], side="left") / srt.size
            upto = np.searchsorted(srt, approx[(me, p)], side="right") / srt.size
            assert approx[(me, p)] in set(srt) and below - 0.001 <= p <= upto + 0.001
        values, counts = np.unique(obs, return_counts=True)
        for v, n, c in zip(values, counts, np.cumsum(counts) / obs.size):
            assert cdf[(me, v)][0] == n and cdf[(me, v)][1] == pytest.approx(c, rel=1e-12)
        for pos in (0, 100, 364):
            col = x[:, pos][~np.isnan(x[:, pos])]
            if col.size:
                assert prof[(me, pos)].n == col.size
                assert prof[(me, pos)].var == pytest.approx(col.var(), rel=1e-9, abs=1e-9)


def test_gap_distribution_and_maxima(spark, folder, expected):
    gaps = {(r.measurement, r.n_missing): r.n_series for r in weather.gap_distribution(spark, folder).collect()}
    want = {}
    for (_, me, _), v in expected.items():
        k = (me, int(np.isnan(v[0]).sum()))
        want[k] = want.get(k, 0) + 1
    assert gaps == want
    maxima = {r.measurement: r for r in weather.series_maxima(spark, folder).collect()}
    for me, items in bw.by_measurement(expected).items():
        mx = [np.nanmax(v) for _, v in items if not np.all(np.isnan(v))]
        assert maxima[me].max_value == max(mx) and maxima[me].n_series == len(mx)
        assert maxima[me].sum_of_maxima == pytest.approx(sum(mx))


def test_covariance_literal(spark):
    rows = [("s1", "M", 2000, [1.0, None, 3.0, 4.0, 5.0]), ("s2", "M", 2000, [2.0, 3.0, 4.0, None, 6.0])]
    df = spark.createDataFrame(rows, "station string, measurement string, year int, vals array<double>")
    profile = ser.position_profile(df)
    assert [r.mean for r in profile.orderBy("pos").collect()] == [1.5, 3.0, 3.5, 4.0, 5.5]
    cov = {(r.i, r.j): r.cov for r in ser.covariance_with_gaps(df, profile).collect()}
    assert cov[(0, 0)] == pytest.approx(0.25)
    assert cov[(0, 1)] == pytest.approx(1.5)
    assert cov[(0, 3)] == pytest.approx(-2.0)
    assert cov[(1, 3)] is None
    assert all(cov[(i, j)] == cov[(j, i)] for i, j in cov)


def test_covariance_and_pca(spark, sf001, expected):
    groups = bw.by_measurement(bw.base(bw.series(sf001)))
    cov = weather.covariance_with_gaps(spark, sf001).where(F.col("measurement") == "TMAX").collect()
    mu, no, want = bw.covariance([v for _, v in groups["TMAX"]])
    got = np.full((365, 365), np.nan)
    for r in cov:
        got[r.i, r.j] = np.nan if r.cov is None else r.cov
        assert r.n_both == no[r.i, r.j]
    assert np.allclose(np.nan_to_num(got), np.nan_to_num(want), rtol=1e-9, atol=1e-6)
    pca = sorted(weather.pca(spark, sf001).where(F.col("measurement") == "TMAX").collect(), key=lambda r: r.k)
    eig = np.array([r.eigenvalue for r in pca])
    vecs = np.array([r.loadings for r in pca])
    matrix = np.nan_to_num(want)
    assert np.all(np.diff(eig) <= 1e-9)
    assert eig.sum() == pytest.approx(np.trace(matrix), rel=1e-9)
    assert np.allclose(vecs @ vecs.T, np.eye(365), atol=1e-8)
    for k in range(3):
        assert np.allclose(matrix @ vecs[k], eig[k] * vecs[k], atol=1e-6 * abs(eig[0]))
        assert vecs[k][np.argmax(np.abs(vecs[k]))] > 0
    share = {r.k: r.share for r in weather.variance_share(spark, sf001).where(F.col("measurement") == "TMAX").collect()}
    assert share[0] == 0.0 and share[365] == pytest.approx(1.0)
    assert share[5] == pytest.approx(eig[:5].sum() / eig.sum())


def test_decompose_matches_numpy(spark, sf001):
    decomposed = {(r.station, r.measurement, r.year): r for r in weather.decompose_residuals(spark, sf001).collect()}
    groups = bw.by_measurement(bw.base(bw.series(sf001)))
    pca = {(r.measurement, r.k): np.array(r.loadings) for r in weather.pca(spark, sf001).where(F.col("k") <= 3).collect()}
    checked = 0
    for me, items in groups.items():
        mu, _, _ = bw.covariance([v for _, v in items])
        u = np.array([pca[(me, k)] for k in (1, 2, 3)])
        for (st, yr), x in items:
            obs = ~np.isnan(x)
            c = u @ (np.where(obs, x, 0.0) - mu)
            total = np.sum(x[obs] ** 2)
            r0 = np.sum((x - mu)[obs] ** 2)
            res_mean = r0 / total if total else None
            key = (st, me, yr)
            if res_mean is None or res_mean >= 1:
                assert key not in decomposed
                continue
            row = decomposed[key]
            assert row.res_mean == pytest.approx(res_mean, rel=1e-9)
            fit = mu.copy()
            for k in range(3):
                fit = fit + c[k] * u[k]
                assert getattr(row, f"coeff_{k + 1}") == pytest.approx(c[k], rel=1e-7, abs=1e-7)
                assert getattr(row, f"res_{k + 1}") == pytest.approx(np.sum((x - fit)[obs] ** 2) / r0, rel=1e-7)
            checked += 1
    assert checked > 0


def test_harmonic_error_published_values(spark):
    t = 2 * math.pi * np.arange(365) / 365
    vals = [float(v) for v in np.abs(t - 4)]
    df = spark.createDataFrame([("s", "M", 2000, vals)], "station string, measurement string, year int, vals array<double>")
    got = {r.max_frequency: r.error for r in dec.harmonic_error(df, (0, 2, 4, 8, 16, 32, 64)).collect()}
    published = {0: 20.788359, 2: 5.127644, 4: 3.487809, 8: 2.590377, 16: 1.836246, 32: 1.291203, 64: 0.878380}
    for f, e in published.items():
        assert got[f] == pytest.approx(e, abs=1e-5)


def test_harmonic_error_of_gaps_repeats_and_missing_series(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(50, 20, 365)
    x[[0, 100, 364]] = np.nan
    rows = [("gaps", _nan_list(x)), ("gaps", _nan_list(x)), ("empty", [None] * 365), ("missing", None)]
    df = spark.createDataFrame(rows, "station string, vals array<double>").coalesce(1)
    out = dec.harmonic_error(df, (8, 0, 2))
    got = sorted((r.station, r.max_frequency, r.error) for r in out.drop("vals").collect())

    def expected(f):
        basis = bw.harmonic_basis(f)
        return np.sqrt(np.nansum((x - basis.T @ (basis @ np.nan_to_num(x))) ** 2))

    assert got == [("empty", f, 0.0) for f in (0, 2, 8)] + [
        ("gaps", f, pytest.approx(expected(f), rel=1e-12)) for f in (0, 0, 2, 2, 8, 8)] + [
        ("missing", f, None) for f in (0, 2, 8)]


def test_harmonic_error_adds_each_term_once(spark):
    df = spark.createDataFrame([("s", [1.0] * 365)], "station string, vals array<double>")
    plan = dec.harmonic_error(df, (0, 1, 2, 4, 8))._jdf.queryExecution().optimizedPlan().toString()
    added = re.findall(r"c, u\), (\d+), (\d+)\)", plan)
    assert sorted((int(first), int(n)) for first, n in added) == [(1, 1), (2, 2), (4, 2), (6, 4), (10, 8)]


def test_harmonic_fit_matches_numpy(spark, odd):
    basis = bw.harmonic_basis(2)
    expected = bw.series(odd)
    for r in weather.harmonic_fit(spark, odd).collect():
        x = expected[(r.station, r.measurement, r.year)][0]
        assert np.allclose(r.coeffs, basis @ np.nan_to_num(x), rtol=1e-9, atol=1e-9)


def test_long_form_dates(spark, odd, ):
    rows = weather.series_to_long(spark, odd).where(F.col("pos").isin(58, 59, 364)).collect()
    for r in rows:
        if r.pos == 59:
            assert (r.date.month, r.date.day) == (3, 1)
        if r.pos == 58:
            assert (r.date.month, r.date.day) == (2, 28)
        if r.pos == 364:
            assert (r.date.month, r.date.day) == (12, 31)


def test_log_hypergeometric_literal(spark):
    df = spark.range(1).select(dep.log_hypergeometric(F.lit(10), F.lit(4), F.lit(5), F.lit(3)).alias("v"))
    assert df.collect()[0].v / 10 == pytest.approx(math.log(60 / 252) / 10, abs=1e-9)
    big = spark.range(1).select(dep.log_factorial(F.lit(1000)).alias("v")).collect()[0].v
    assert big == pytest.approx(math.lgamma(1001), rel=1e-13)


def test_pairs_match_brute_force(spark, odd):
    """The pair operators on rain days (PRCP > 0): the tables carry no snow-depth series."""
    expected = bw.series(odd)
    stations = dict(spark.read.parquet(f"{odd}/stations.parquet").select("station", "region").collect())
    rows = [(stations[st], st, yr, _nan_list(v[0])) for (st, me, yr), v in expected.items()
            if me == "PRCP" and st in stations]
    df = spark.createDataFrame(rows, "region string, station string, year int, vals array<double>")
    got = {(r.station_a, r.station_b): (r.m, r.n1, r.n2, r.l) for r in dep.pair_cooccurrence(df).collect()}
    by_station = {}
    for region, st, yr, vals in rows:
        by_station.setdefault(st, {})[yr] = np.array([np.nan if v is None else v for v in vals])
    want = {}
    names = sorted(by_station)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            m = n1 = n2 = l = 0
            for yr in set(by_station[a]) & set(by_station[b]):
                xa, xb = by_station[a][yr], by_station[b][yr]
                both = ~np.isnan(xa) & ~np.isnan(xb)
                m += both.sum()
                n1 += (both & (np.nan_to_num(xa) > 0)).sum()
                n2 += (both & (np.nan_to_num(xb) > 0)).sum()
                l += (both & (np.nan_to_num(xa) > 0) & (np.nan_to_num(xb) > 0)).sum()
            if m:
                want[(a, b)] = (m, n1, n2, l)
    assert got == want
    # Small station blocks split each region over several block pairs; the counts must not change.
    for block_size in (1, 2, 3):
        blocked = {(r.station_a, r.station_b): (r.m, r.n1, r.n2, r.l)
                   for r in dep.pair_cooccurrence(df, block_size).collect()}
        assert blocked == want
    dependence = dep.pair_dependence(dep.pair_cooccurrence(df), df.select("region", "station").distinct())
    scores = {(r.station_a, r.station_b): r for r in dependence.collect()}
    for (a, b), (m, n1, n2, l) in want.items():
        lp = (math.lgamma(n1 + 1) - math.lgamma(l + 1) - math.lgamma(n1 - l + 1)
              + math.lgamma(m - n1 + 1) - math.lgamma(n2 - l + 1) - math.lgamma(m - n1 - n2 + l + 1)
              - math.lgamma(m + 1) + math.lgamma(n2 + 1) + math.lgamma(m - n2 + 1))
        if m >= 200:
            assert scores[(a, b)].log_prob_per_day == pytest.approx(lp / m, rel=1e-9, abs=1e-12)
    assert all(scores[(s, s)].log_prob_per_day == -0.4 for s in names)
    comps = dep.dependence_components(dependence).collect()
    assert {r.k for r in comps} == set(range(1, min(10, len(names)) + 1))
    order = dep.reorder_matrix(dependence).collect()
    assert len(order) == len(names) ** 2
    hist = dep.pair_score_histogram(dependence).collect()
    assert len(hist) == 100 * len({r[0] for r in rows}) or not any(m >= 200 for m, *_ in want.values())


def test_region_pca_matches_numpy(spark, folder, expected):
    regions = dict(duckdb.sql(f"select station, region from '{folder}/stations.parquet' "
                              f"where region is not null").fetchall())
    groups = {}
    for (st, me, yr), v in bw.base(expected).items():
        if st in regions:
            groups.setdefault((regions[st], me), []).append(v[0])
    got = {}
    for r in weather.region_pca(spark, folder).collect():
        got.setdefault((r.region, r.measurement), {})[r.k] = r
    assert set(got) == set(groups)
    for key, values in groups.items():
        _, _, cov = bw.covariance(values)
        matrix = np.nan_to_num(cov)
        eig = np.sort(np.linalg.eigvalsh((matrix + matrix.T) / 2))[::-1]
        rows = got[key]
        assert sorted(rows) == list(range(1, 6))
        for k, r in rows.items():
            assert r.n_series == len(values)
            assert r.eigenvalue == pytest.approx(eig[k - 1], rel=1e-7, abs=1e-6 * abs(eig[0]))
            if eig.sum() != 0:
                assert r.share == pytest.approx(eig[:k].sum() / eig.sum(), rel=1e-7, abs=1e-9)


def test_region_residuals_match_numpy(spark, folder, expected):
    regions = dict(duckdb.sql(f"select station, region from '{folder}/stations.parquet' "
                              f"where region is not null").fetchall())
    basis = {(r.region, r.measurement): (np.array(r.mu), np.array(r.basis))
             for r in weather.region_basis(spark, folder).collect()}
    got = {(r.station, r.measurement, r.year): r for r in weather.region_residuals(spark, folder).collect()}
    groups = {}
    for (st, me, yr), v in bw.base(expected).items():
        if st in regions:
            groups.setdefault((regions[st], me), []).append(((st, yr), v[0]))
    assert len(got) == sum(len(items) for items in groups.values())
    for key, items in groups.items():
        mu_np, _, cov = bw.covariance([v for _, v in items])
        mu, u = basis[key]
        assert np.allclose(mu, mu_np, rtol=1e-9, atol=1e-9)
        matrix = np.nan_to_num(cov)
        eig = np.sort(np.linalg.eigvalsh((matrix + matrix.T) / 2))[::-1]
        for k in range(len(u)):
            assert np.allclose(matrix @ u[k], eig[k] * u[k], atol=1e-6 * max(abs(eig[0]), 1.0))
        for (st, yr), x in items:
            row = got[(st, key[1], yr)]
            assert row.region == key[0]
            obs = ~np.isnan(x)
            c = u @ (np.where(obs, x, 0.0) - mu)
            total = np.sum(x[obs] ** 2)
            r0 = np.sum((x - mu)[obs] ** 2)
            assert (row.res_mean is None) if total == 0 else row.res_mean == pytest.approx(r0 / total, rel=1e-9)
            fit = mu.copy()
            for k in range(len(u)):
                fit = fit + c[k] * u[k]
                assert getattr(row, f"coeff_{k + 1}") == pytest.approx(c[k], rel=1e-7, abs=1e-7)
                rk = np.sum((x - fit)[obs] ** 2)
                want = None if r0 == 0 else rk / r0
                assert (getattr(row, f"res_{k + 1}") is None) if want is None else \
                    getattr(row, f"res_{k + 1}") == pytest.approx(want, rel=1e-7, abs=1e-12)


def test_rain_pairs_follow_the_hypergeometric_law(spark, sf001):
    rows = weather.rain_pair_dependence(spark, sf001).collect()
    assert rows and all(r.station_a < r.station_b and r.l <= min(r.n1, r.n2) for r in rows)
    for r in rows:
        if r.m < 200:
            assert r.log_prob_per_day is None
        else:
            ways = math.comb(r.n1, r.l) * math.comb(r.m - r.n1, r.n2 - r.l)
            assert r.log_prob_per_day == pytest.approx((math.log(ways) - math.log(math.comb(r.m, r.n2))) / r.m, abs=1e-9)


def test_series_are_unpacked_in_small_batches(spark):
    rows = spark.range(2500, numPartitions=1).select(F.unhex(F.repeat(F.lit("003c"), 365)).alias("vector"))
    got = [b.num_rows for b in packed.small_batches([pa.record_batch([pa.array(range(2500))], names=["x"])])]
    assert got == [1000, 1000, 500]
    frame = type("Frame", (), {"schema": rows.schema, "mapInArrow": lambda self, run, schema: run})()
    vectors = pa.record_batch([pa.array([b"\x00\x3c" * 365] * 2500)], names=["vector"])
    assert max(b.num_rows for b in packed.unpack_vectors(frame)([vectors])) == 1000


def test_gram_sums_read_small_batches(monkeypatch):
    sizes, small = [], ser.small_batches
    monkeypatch.setattr(ser, "small_batches", lambda batches: (sizes.append(b.num_rows) or b for b in small(batches)))
    batch = pa.record_batch([pa.array(["TMAX"] * 2500), pa.array([[1.0, None]] * 2500)], names=["measurement", "vals"])
    (sums,) = ser._gram_partials([batch], ["measurement"])
    assert sums.column("o").to_pylist() == [[2500, 0], [0, 0]] and sizes == [1000, 1000, 500]


def test_gram_sums_hold_few_groups():
    seen = []

    def batches():
        for i in range(30):
            seen.append(i)
            yield pa.record_batch([pa.array([i] * 2), pa.array([[1.0, 2.0]] * 2)], names=["region", "vals"])

    sums = ser._gram_partials(batches(), ["region"])
    assert next(sums).column("o").to_pylist() == [[2, 4], [4, 8]] and len(seen) <= ser.OPEN_GROUPS + 1
    assert len(list(sums)) == 29
