"""Plain numpy versions of the series rules, used as independent checks of the Spark jobs."""

from __future__ import annotations

import duckdb
import numpy as np


def series(folder):
    """{(station, measurement, year): (values with NaN gaps, lat, lon, elev)} chosen as the jobs do."""
    rows = duckdb.sql(f"select station, measurement, year, latitude, longitude, elevation, vector "
                      f"from '{folder}/weather_series.parquet'").fetchall()
    best = {}
    for st, me, yr, lat, lon, el, vec in rows:
        if vec is None or len(vec) != 730:
            continue
        vals = np.frombuffer(bytes(vec), dtype="<f2").astype(np.float64)
        key = (int(np.isnan(vals).sum()), bytes(vec))
        k = (st, me, yr)
        if k not in best or key < best[k][0]:
            best[k] = (key, vals, lat, lon, el)
    return {k: v[1:] for k, v in best.items()}


def base(all_series, max_missing=50):
    return {k: v for k, v in all_series.items() if np.isnan(v[0]).sum() <= max_missing}


def by_measurement(sel):
    out = {}
    for (st, me, yr), v in sel.items():
        out.setdefault(me, []).append(((st, yr), v[0]))
    return out


def covariance(values):
    x = np.stack(values)
    mask = ~np.isnan(x)
    z = np.where(mask, x, 0.0)
    mu = np.where(mask.sum(0) > 0, z.sum(0) / np.maximum(mask.sum(0), 1), 0.0)
    o = z.T @ z
    no = mask.astype(float).T @ mask.astype(float)
    with np.errstate(invalid="ignore", divide="ignore"):
        cov = np.where(no > 0, o / no - np.outer(mu, mu), np.nan)
    return mu, no, cov


def harmonic_basis(f_max, d=365):
    t = 2 * np.pi * np.arange(d) / d
    rows = [np.full(d, 1 / np.sqrt(d))]
    for f in range(1, f_max + 1):
        rows += [np.sqrt(2 / d) * np.sin(f * t), np.sqrt(2 / d) * np.cos(f * t)]
    return np.array(rows)
