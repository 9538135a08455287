"""Principal components and fits of yearly series.

The eigen-decomposition is the only step that needs a whole matrix: one 365 x 365 covariance per
measurement, solved with numpy inside ``applyInPandas``. Its size does not grow with the data.
Coefficients, residuals and reconstructions are array expressions evaluated per row against a
per-measurement basis row, joined in by measurement (a handful of rows, broadcast).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.sources.packed import DAYS
from tessera.operators.series import dot, zero_filled

ship_by_value(__name__)


def _canonical_sign(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its entry of largest magnitude is positive (first on ties)."""
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def _eigen(pdf: pd.DataFrame, keys: Sequence[str], index_col: str, n: int) -> pd.DataFrame:
    matrix = np.zeros((n, n))
    values = pdf["cov"].fillna(0.0).to_numpy()
    matrix[pdf["i"].to_numpy(), pdf["j"].to_numpy()] = values
    matrix = (matrix + matrix.T) / 2.0
    eigval, eigvec = np.linalg.eigh(matrix)
    order = np.argsort(eigval, kind="stable")[::-1]
    eigval, eigvec = eigval[order], _canonical_sign(eigvec[:, order])
    out = pd.DataFrame({k: pdf[k].iloc[0] for k in keys}, index=range(n))
    out[index_col] = np.arange(1, n + 1, dtype=np.int32)
    out["eigenvalue"] = eigval
    out["loadings"] = list(eigvec.T)
    return out


def pca_from_covariance(cov: DataFrame, size: int = DAYS, keys: Sequence[str] = ("measurement",)) -> DataFrame:
    """Per group (default: measurement): eigenvalues in descending order and unit eigenvectors
    (sign-normalised). One task solves one group's size x size matrix."""
    keys = list(keys)
    schema = ", ".join(f"{k} {cov.schema[k].dataType.simpleString()}" for k in keys) + \
        ", k int, eigenvalue double, loadings array<double>"
    return cov.select(*keys, "i", "j", "cov").groupBy(*keys).applyInPandas(
        lambda pdf: _eigen(pdf, keys, "k", size), schema)


def variance_share(pca: DataFrame, keys: Sequence[str] = ("measurement",)) -> DataFrame:
    """Cumulative share of the eigenvalue total for k = 0..n; null when the total is 0."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("eigenvalue").over(Window.partitionBy(*keys))
    shares = pca.select(*keys, F.col("k").cast("int"),
                        F.when(total != 0, F.sum("eigenvalue").over(w) / total).alias("share"))
    totals = pca.groupBy(*keys).agg(F.sum("eigenvalue").alias("_t"))
    zero = totals.select(*keys, F.lit(0).alias("k"),
                         F.when(F.col("_t") != 0, F.lit(0.0)).alias("share"))
    return shares.unionByName(zero)


def top_basis(pca: DataFrame, profile_means: DataFrame, n_components: int = 3,
              keys: Sequence[str] = ("measurement",)) -> DataFrame:
    """One row per group (default: measurement): ``mu`` and ``basis`` (the first n loadings)."""
    keys = list(keys)
    top = pca.where(F.col("k") <= n_components).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("k", "loadings"))).alias("_b"))
    return top.join(profile_means, keys).select(
        *keys, "mu", F.transform("_b", lambda s: s["loadings"]).alias("basis"))


def coefficients(vals: Column, mu: Column, basis: Column) -> Column:
    """c_k = u_k . (x0 - mu), with gaps counted as 0 before centring."""
    centred = F.zip_with(zero_filled(vals), mu, lambda x, m: x - m)
    return F.transform(basis, lambda u: dot(u, centred))


def _partial_fits(mu: Column, basis: Column, coeffs: Column) -> Column:
    """Arrays mu + c_1 u_1 + ... + c_k u_k for k = 1..n."""
    n = F.size(basis)

    def fit_upto(k):
        terms = F.slice(F.arrays_zip(coeffs.alias("c"), basis.alias("u")), 1, k)
        return F.aggregate(terms, mu, lambda acc, t: F.zip_with(acc, t["u"], lambda a, u: a + t["c"] * u))

    return F.transform(F.sequence(F.lit(1), n), fit_upto)


def observed_sq_error(vals: Column, fit: Column) -> Column:
    """Sum over observed days of (x - fit)^2."""
    return F.aggregate(F.zip_with(vals, fit, lambda x, f: F.when(x.isNotNull(), (x - f) * (x - f))),
                       F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


def project(series: DataFrame, basis: DataFrame, n_components: int = 3,
            keys: Sequence[str] = ("measurement",)) -> DataFrame:
    """Add coeff_1..coeff_n for every series, on its group's basis.

    Per measurement the basis table has six rows of fixed size and is broadcast; for other
    groups (such as region and measurement) it grows with the number of groups, so the planner
    chooses the join from its size.
    """
    keys = list(keys)
    side = F.broadcast(basis) if keys == ["measurement"] else basis
    joined = series.join(side, keys)
    c = coefficients(F.col("vals"), F.col("mu"), F.col("basis"))
    out = joined.withColumn("_c", c)
    return out.select(*series.columns, *[F.col("_c")[i].alias(f"coeff_{i + 1}") for i in range(n_components)],
                      "mu", "basis", "_c")


def decompose(series: DataFrame, basis: DataFrame, n_components: int = 3,
              keys: Sequence[str] = ("measurement",)) -> DataFrame:
    """Add total_var, res_mean, res_1..res_n and coeff_1..coeff_n.

    total_var = sum x^2, R_0 = sum (x - mu)^2 and R_k = sum (x - fit_k)^2 over observed days;
    res_mean = R_0 / total_var and res_k = R_k / R_0 (null on a zero denominator).
    """
    projected = project(series, basis, n_components, keys)
    vals = F.col("vals")
    total_var = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + F.coalesce(x * x, F.lit(0.0)))
    r0 = observed_sq_error(vals, F.col("mu"))
    fits = _partial_fits(F.col("mu"), F.col("basis"), F.col("_c"))
    rk = F.transform(fits, lambda f: observed_sq_error(vals, f))
    with_r = projected.withColumns({"total_var": total_var, "_r0": r0, "_rk": rk})
    res = {f"res_{i + 1}": F.try_divide(F.col("_rk")[i], F.col("_r0")) for i in range(n_components)}
    return with_r.withColumns({"res_mean": F.try_divide(F.col("_r0"), F.col("total_var")), **res}) \
        .drop("_r0", "_rk", "_c", "mu", "basis")


def reconstruct(series: DataFrame, basis: DataFrame) -> DataFrame:
    """One row per series and k: mu + c_1 u_1 + ... + c_k u_k (defined at gaps too)."""
    projected = project(series, basis)
    fits = _partial_fits(F.col("mu"), F.col("basis"), F.col("_c"))
    return projected.select(*series.columns, F.posexplode(fits).alias("k", "recon")) \
        .withColumn("k", (F.col("k") + 1).cast("int"))


# ---------------------------------------------------------------------------------------------
# Harmonic bases: the constant, then a sine and a cosine for each frequency.

def harmonic_basis(max_frequency: int, d: int = DAYS) -> Column:
    """Array of 2F + 1 vectors of length d: 1/sqrt(d), then sqrt(2/d) sin(f t), sqrt(2/d) cos(f t)."""
    t = 2 * math.pi / d * np.arange(d)
    vectors = [np.full(d, 1 / math.sqrt(d))]
    for f in range(1, max_frequency + 1):
        vectors += [math.sqrt(2 / d) * np.sin(f * t), math.sqrt(2 / d) * np.cos(f * t)]
    # Text cast to numbers is folded into one constant when the query is planned.
    return F.array(*[F.split(F.lit(",".join(map(repr, v.tolist()))), ",").cast("array<double>") for v in vectors])


def harmonic_coefficients(vals: Column, basis: Column) -> Column:
    """c_k = u_k . x0 with gaps as 0 and no mean removed."""
    # A one-element array binds x0, so that the gaps aren't filled anew for every vector.
    return F.transform(F.array(zero_filled(vals)), lambda x0: F.transform(basis, lambda u: dot(u, x0)))[0]


def harmonic_fit(series: DataFrame, max_frequency: int = 2) -> DataFrame:
    basis = harmonic_basis(max_frequency)
    return series.withColumn("coeffs", harmonic_coefficients(F.col("vals"), basis))


def harmonic_error(series: DataFrame, frequencies: Sequence[int] = (0, 1, 2, 4, 8)) -> DataFrame:
    """Euclidean error over observed days of the fit with each maximum frequency.

    Each frequency adds its own terms to the fit of the next lower one.
    """
    basis = harmonic_basis(max(frequencies))
    fitted = series.withColumn("_u", basis).withColumn("_c", harmonic_coefficients(F.col("vals"), F.col("_u")))
    terms = F.arrays_zip(F.col("_c").alias("c"), F.col("_u").alias("u"))
    fit, n_terms = F.array_repeat(F.lit(0.0), DAYS), 0
    for f in sorted(set(frequencies)):
        own = F.slice(terms, n_terms + 1, 2 * f + 1 - n_terms)
        fitted = fitted.withColumn(f"_fit_{f}", F.aggregate(
            own, fit, lambda acc, t: F.zip_with(acc, t["u"], lambda a, u: a + t["c"] * u)))
        fit, n_terms = F.col(f"_fit_{f}"), 2 * f + 1

    errors = F.array(*[F.struct(F.lit(f).alias("max_frequency"),
                                F.sqrt(observed_sq_error(F.col("vals"), F.col(f"_fit_{f}"))).alias("error"))
                       for f in frequencies])
    return fitted.select(*series.columns, F.explode(errors).alias("e")).select(
        *series.columns, F.col("e.max_frequency").cast("int").alias("max_frequency"), "e.error")
