"""Station summaries and panel statistics against plain Python / numpy versions of their rules."""

import math

import duckdb
import numpy as np
import pytest

from tessera.operators import dependence as dep
from tessera.plans import weather
from tests import brute_weather as bw


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd, sf001):
    return odd if request.param == "odd" else sf001


@pytest.fixture(scope="module")
def expected(folder):
    return bw.series(folder)


def _per_station(expected):
    out = {}
    for (st, me, yr), v in expected.items():
        out.setdefault((st, me), []).append((yr, v[0]))
    return out


def test_station_observed_days(spark, folder, expected):
    got = {(r.station, r.measurement): r for r in weather.station_observed_days(spark, folder).collect()}
    want = _per_station(expected)
    assert set(got) == set(want)
    for key, items in want.items():
        r = got[key]
        years = [y for y, _ in items]
        assert r.n_years == len(items)
        assert r.n_days == sum(int((~np.isnan(v)).sum()) for _, v in items)
        assert (r.first_year, r.last_year) == (min(years), max(years))


def test_station_summary_and_scaling(spark, folder, expected):
    info = {r[0]: r[1:] for r in duckdb.sql(
        f"select station, name, region, latitude, longitude from '{folder}/stations.parquet'").fetchall()}
    got = {(r.station, r.measurement): r for r in weather.station_summary(spark, folder).collect()}
    want = _per_station(expected)
    assert set(got) == set(want)
    means = {}
    for key, items in want.items():
        values = np.concatenate([v[~np.isnan(v)] for _, v in items])
        r = got[key]
        assert (r.n_years, r.n_values) == (len(items), len(values))
        if len(values):
            means[key] = float(values.mean())
            assert r.mean_value == pytest.approx(means[key], rel=1e-12, abs=1e-9)
        else:
            assert r.mean_value is None
        assert (r.name, r.region, r.latitude, r.longitude) == info.get(key[0], (None, None, None, None))
    scaled = {(r.station, r.measurement): r.scaled for r in weather.station_mean_scaled(spark, folder).collect()}
    assert set(scaled) == set(means)
    for (st, me), m in means.items():
        same = [v for (s2, m2), v in means.items() if m2 == me]
        lo, hi = min(same), max(same)
        if hi == lo:
            assert scaled[(st, me)] is None
        else:
            assert scaled[(st, me)] == pytest.approx((m - lo) / (hi - lo), abs=1e-9)


# A made-up panel with odd rows: null cells, a station seen in one year only, a region with a
# single station, and a region whose cells are all zero.
PANEL = [
    ("r1", "TMAX", "a", 2000, 1.0), ("r1", "TMAX", "a", 2001, 3.0), ("r1", "TMAX", "a", 2002, None),
    ("r1", "TMAX", "b", 2000, -2.0), ("r1", "TMAX", "b", 2001, 5.0), ("r1", "TMAX", "b", 2002, 4.0),
    ("r1", "TMAX", "c", 2001, 10.0),
    ("r2", "TMAX", "d", 1999, 2.0), ("r2", "TMAX", "d", 2000, 6.0),
    ("r3", "PRCP", "e", 2000, 0.0), ("r3", "PRCP", "f", 2000, 0.0),
]


def _panel(spark):
    return spark.createDataFrame(PANEL, "region string, measurement string, station string, year int, x double")


def _groups():
    out = {}
    for reg, me, st, yr, x in PANEL:
        if x is not None:
            out.setdefault((reg, me), []).append([st, yr, x])
    return out


def _demean(cells, by):
    idx = 0 if by == "station" else 1
    sums = {}
    for c in cells:
        sums.setdefault(c[idx], []).append(c[2])
    return [[c[0], c[1], c[2] - sum(sums[c[idx]]) / len(sums[c[idx]])] for c in cells]


def _rms(cells):
    return math.sqrt(sum(c[2] ** 2 for c in cells) / len(cells))


def test_variance_attribution(spark):
    got = {(r.region, r.measurement): r for r in dep.variance_attribution(_panel(spark)).collect()}
    want = _groups()
    assert set(got) == set(want)
    for key, cells in want.items():
        r = got[key]
        raw, ns, ny = _rms(cells), _rms(_demean(cells, "station")), _rms(_demean(cells, "year"))
        assert r.n_cells == len(cells)
        assert (r.rms_raw, r.rms_no_station, r.rms_no_year) == pytest.approx((raw, ns, ny), abs=1e-12)
        if raw == 0:
            assert r.frac_station is None and r.frac_year is None
        else:
            assert r.frac_station == pytest.approx((raw - ns) / raw)
            assert r.frac_year == pytest.approx((raw - ny) / raw)


def test_alternating_demean(spark):
    got = {}
    for r in dep.alternating_demean(_panel(spark), rounds=3).collect():
        got[(r.region, r.measurement, r.round, r.step)] = r.rms
    for key, cells in _groups().items():
        want = [(0, "raw", _rms(cells))]
        for rnd in range(1, 4):
            cells = _demean(cells, "year")
            want.append((rnd, "year", _rms(cells)))
            cells = _demean(cells, "station")
            want.append((rnd, "station", _rms(cells)))
        for rnd, step, value in want:
            assert got[(*key, rnd, step)] == pytest.approx(value, abs=1e-12)
        series = [value for _, _, value in want]
        assert all(b <= a + 1e-12 for a, b in zip(series, series[1:]))
    assert len(got) == len(_groups()) * 7


def test_project_and_reconstruct_match_numpy(spark, folder, expected):
    from pyspark.sql import functions as F
    groups = bw.by_measurement(bw.base(expected))
    pca = {(r.measurement, r.k): np.array(r.loadings)
           for r in weather.pca(spark, folder).where(F.col("k") <= 3).collect()}
    coeffs = {(r.station, r.measurement, r.year): (r.coeff_1, r.coeff_2, r.coeff_3)
              for r in weather.project_series(spark, folder).collect()}
    recon = {(r.station, r.measurement, r.year, r.k): np.array(r.recon)
             for r in weather.reconstruct_series(spark, folder).collect()}
    assert len(coeffs) == sum(len(items) for items in groups.values())
    assert len(recon) == 3 * len(coeffs)
    for me, items in groups.items():
        mu, _, _ = bw.covariance([v for _, v in items])
        u = np.array([pca[(me, k)] for k in (1, 2, 3)])
        for (st, yr), x in items:
            c = u @ (np.where(np.isnan(x), 0.0, x) - mu)
            scale = max(1.0, float(np.abs(c).max()))
            assert np.allclose(coeffs[(st, me, yr)], c, rtol=1e-7, atol=1e-9 * scale)
            fit = mu.copy()
            for k in range(3):
                fit = fit + c[k] * u[k]
                assert np.allclose(recon[(st, me, yr, k + 1)], fit, rtol=1e-7, atol=1e-7)


@pytest.fixture(scope="module")
def decomposed(spark, folder):
    return weather.decompose_residuals(spark, folder).collect()


def test_rank_exemplars(spark, folder, decomposed):
    cutoff, k = 0.4, 12
    lists = {"best_fit": ("res_3", False, None), "worst_fit": ("res_3", True, None)}
    for i in (1, 2, 3):
        lists[f"coeff_{i}_high"] = (f"coeff_{i}", True, f"res_{i}")
        lists[f"coeff_{i}_low"] = (f"coeff_{i}", False, f"res_{i}")
    want = {}
    for name, (col, descending, gate) in lists.items():
        for me in {r.measurement for r in decomposed}:
            rows = [r for r in decomposed if r.measurement == me and getattr(r, col) is not None
                    and (gate is None or (getattr(r, gate) is not None and getattr(r, gate) < cutoff))]
            rows.sort(key=lambda r: (-getattr(r, col) if descending else getattr(r, col), r.station, r.year))
            for rank, r in enumerate(rows[:k], start=1):
                want[(me, name, rank)] = (r.station, r.year, getattr(r, col))
    got = {(r.measurement, r.list, r.rank): (r.station, r.year, r.value)
           for r in weather.rank_exemplars(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, (st, yr, value) in want.items():
        assert got[key][:2] == (st, yr)
        assert got[key][2] == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_station_year_pivot(spark, folder, decomposed):
    regions = dict(duckdb.sql(f"select station, region from '{folder}/stations.parquet'").fetchall())
    cells = {}
    for r in decomposed:
        if r.station in regions and r.coeff_1 is not None:
            cells.setdefault((regions[r.station], r.measurement), {})[(r.station, r.year)] = r.coeff_1
    want = {}
    for (reg, me), values in cells.items():
        members = {st for st, _ in values}
        for yr in {yr for _, yr in values}:
            want[(reg, me, yr)] = {st: values.get((st, yr)) for st in members}
    got = {(r.region, r.measurement, r.year): dict(r.cells) for r in weather.station_year_pivot(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key].keys() == row.keys()
        for st, v in row.items():
            assert (got[key][st] is None) if v is None else got[key][st] == pytest.approx(v, rel=1e-9)


def _kept(folder, decomposed):
    """{(region, measurement): {(station, year): values}} of the series that the decomposition keeps."""
    regions = dict(duckdb.sql(f"select station, region from '{folder}/stations.parquet'").fetchall())
    all_series, out = bw.series(folder), {}
    for r in decomposed:
        if r.station in regions:
            out.setdefault((regions[r.station], r.measurement), {})[(r.station, r.year)] = all_series[(r.station, r.measurement, r.year)][0]
    return out


def test_daily_variance(spark, folder, decomposed):
    want = {}
    for key, series in _kept(folder, decomposed).items():
        names, x = [st for st, _ in series], np.stack(list(series.values()))
        years = np.array([yr for _, yr in series])
        no_station, no_day = x.copy(), x.copy()
        for st in set(names):
            own = np.array([s == st for s in names])
            no_station[own] -= np.nanmean(x[own])
        for yr in set(years):
            with np.errstate(all="ignore"):
                own = x[years == yr]
                n = (~np.isnan(own)).sum(axis=0)
                no_day[years == yr] -= np.nansum(own, axis=0) / n
        want[key] = [int((~np.isnan(x)).sum()), *(np.sqrt(np.nanmean(v ** 2)) for v in (x, no_station, no_day))]
    got = {(r.region, r.measurement): r for r in weather.daily_variance(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    for key, (n, raw, no_station, no_day) in want.items():
        r = got[key]
        assert r.n_values == n and (r.rms_raw, r.rms_no_station, r.rms_no_day) == pytest.approx((raw, no_station, no_day), rel=1e-9, abs=1e-9)
        assert (r.frac_station, r.frac_day) == pytest.approx(((raw - no_station) / raw, (raw - no_day) / raw), abs=1e-9)


def test_rain_component_map(spark, sf001, tmp_path):
    scores = weather.rain_pair_dependence(spark, sf001).collect()
    places = {r[0]: r[1:] for r in duckdb.sql(f"select station, name, latitude, longitude, elevation from '{sf001}/stations.parquet'").fetchall()}
    got = {}
    for r in weather.rain_component_map(spark, sf001, str(tmp_path)).collect():
        got.setdefault((r.region, r.k), {})[r.station] = r
    matrices = {(r.region, r.k, r.position): r for r in spark.read.parquet(str(tmp_path / "rain_matrices")).collect()}
    want = set()
    for region in {r.region for r in scores}:
        own = [r for r in scores if r.region == region]
        names = sorted({r.station_a for r in own} | {r.station_b for r in own})
        d = np.full((len(names), len(names)), -0.4)
        for r in own:
            a, b = names.index(r.station_a), names.index(r.station_b)
            d[a, b] = d[b, a] = r.log_prob_per_day or 0.0
        centred = d - d.mean(axis=0)
        g = centred.T @ centred
        values = np.linalg.eigvalsh(g)[::-1]
        for k in range(1, min(4, len(names) - 1) + 1):
            want.add((region, k))
            rows = [got[region, k][st] for st in names]
            loading = np.array([r.loading for r in rows])
            assert np.allclose(g @ loading, values[k - 1] * loading, atol=1e-9 * values[0]) and np.linalg.norm(loading) == pytest.approx(1)
            assert all(r.share == pytest.approx(values[k - 1] / values.sum(), abs=1e-9) for r in rows)
            assert loading[np.flatnonzero(np.abs(loading) >= np.abs(loading).max() - 1e-9)[0]] > 0
            order = sorted(range(len(names)), key=lambda i: (loading[i], names[i]))
            assert [rows[i].position for i in order] == list(range(1, len(names) + 1))
            assert all((r.name, r.latitude, r.longitude, r.elevation) == places[r.station] for r in rows)
            for place, i in enumerate(order, start=1):
                row = matrices[str(region) if isinstance(region, str) else region, k, place]
                assert row.station == names[i] and [v or 0.0 for v in row.scores] == pytest.approx(d[i, order].tolist())
    assert want and got.keys() == want


def test_weather_statistics(spark, sf001):
    got = {r.measurement: r for r in weather.weather_statistics(spark, sf001).collect()}
    groups = bw.by_measurement(bw.base(bw.series(sf001)))
    assert got.keys() == groups.keys()
    for me, items in groups.items():
        x = np.stack([v for _, v in items])
        seen = np.sort(x[~np.isnan(x)])
        r = got[me]
        assert (r.n_series, r.n_values) == (len(x), len(seen))
        assert (r.mean, r.std) == pytest.approx((seen.mean(), seen.std()), rel=1e-9)
        for p, value in ((1, r.p001), (10, r.p01), (990, r.p99), (999, r.p999)):
            assert value == seen[-(-p * len(seen) // 1000) - 1]
        cov = np.nan_to_num(bw.covariance(list(x))[2])
        eig = np.sort(np.linalg.eigvalsh((cov + cov.T) / 2))[::-1]
        assert r.var_top5 == pytest.approx(eig[:5].sum() / eig.sum(), rel=1e-7)


def test_region_climate_trend(spark, folder, expected):
    regions = dict(duckdb.sql(f"select station, region from '{folder}/stations.parquet'").fetchall())
    cells = {}
    for (station, measurement, year), (vals, *_) in bw.base(expected).items():
        if station in regions:
            stations = cells.setdefault((regions[station], measurement), {})
            stations.setdefault(station, []).append((year, vals))
    want = {}
    for key, stations in cells.items():
        joint = spread = n = 0
        seen = []
        for rows in stations.values():
            vals = np.stack([v for _, v in rows])
            years = np.where(np.isnan(vals), np.nan, np.array([[float(y)] for y, _ in rows]))
            for day in range(365):
                y, v = (x[~np.isnan(vals[:, day]), day] for x in (years, vals))
                if len(y):
                    joint += ((y - y.mean()) * (v - v.mean())).sum()
                    spread += ((y - y.mean()) ** 2).sum()
                    n += len(y)
                    seen += [y.min(), y.max()]
        if n:
            want[key] = min(seen), max(seen), n, 10 * joint / spread if spread else None
    got = {(r.region, r.measurement): tuple(r)[2:] for r in weather.region_climate_trend(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for key, row in want.items():
        assert got[key][:3] == row[:3]
        assert got[key][3] == (None if row[3] is None else pytest.approx(row[3], rel=1e-6, abs=1e-8))


def test_dependence_by_distance(spark):
    """Stations and scores are made up for the test."""
    places = {"a": (10.0, 20.0, 5.0), "b": (11.0, 179.5, 80.0), "c": (-40.0, -179.0, -999.9), "d": (float("nan"), 3.0, 300.0),
              "e": (12.0, 20.5, 9.0)}
    stations = spark.createDataFrame([(k, *v) for k, v in places.items()],
                                     "station string, latitude double, longitude double, elevation double")
    pairs = [("r", a, b, math.sin(ord(a) * 7 + ord(b))) for a in places for b in places if a < b]
    pairs += [("r", "a", "x", 1.0), ("r", "a", "b", None), ("one", "a", "b", 2.0), ("same", "a", "b", 2.0), ("same", "a", "e", 2.0)]
    got = {r.region: tuple(r)[1:] for r in dep.dependence_by_distance(
        spark.createDataFrame(pairs, "region string, station_a string, station_b string, log_prob_per_day double"), stations).collect()}

    def point(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return np.array([math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)])

    scored = [(places[a], places[b], s) for r, a, b, s in pairs if r == "r" and s is not None and b != "x"]
    far = [(math.acos(point(*p[:2]) @ point(*q[:2])), s) for p, q, s in scored if not math.isnan(p[0] + q[0])]
    high = [(abs(p[2] - q[2]), s) for p, q, s in scored if -999.9 not in (p[2], q[2])]
    assert got["r"] == pytest.approx((len(far), np.corrcoef(*zip(*far))[0, 1], len(high), np.corrcoef(*zip(*high))[0, 1]))
    assert got["one"] == (1, None, 1, None) and got["same"] == (2, None, 2, None)
