"""Station panels and station-pair dependence.

* Panels are (region, measurement, station, year, x) rows. Variance attribution and the
  alternating de-meaning use window means over station or year, never a pivot.
* Pair statistics use per-(region, year) Gram matrices: with O the stations x days 0/1 matrix of
  observed days and P that of positive days, the shared days are O Oᵀ, the positive days of each
  side P Oᵀ and O Pᵀ, and the jointly positive days P Pᵀ. Each group holds one year of one
  region's pair of station blocks (at most 2 x block size x 365 values), and the partial counts
  are summed per pair by Spark, so no per-day pair rows are ever produced.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.shipping import ship_by_value
from tessera.operators.relational import equal_width_histogram
from tessera.operators.series import dot, observed_sum, zero_filled
from tessera.sources.packed import DAYS

ship_by_value(__name__)

DIAGONAL_SCORE = -0.4
MIN_SHARED_DAYS = 200
UNKNOWN_ELEVATION = -999.9  # as the station list marks it


def rms(col: str) -> Column:
    return F.sqrt(F.avg(F.col(col) * F.col(col)))


def variance_attribution(panel: DataFrame, keys=("region", "measurement")) -> DataFrame:
    """RMS of the panel before and after removing station means or year means."""
    keys = list(keys)
    station_mean = F.avg("x").over(Window.partitionBy(*keys, "station"))
    year_mean = F.avg("x").over(Window.partitionBy(*keys, "year"))
    cells = panel.where(F.col("x").isNotNull()).select(
        *keys, "x", (F.col("x") - station_mean).alias("x_ns"), (F.col("x") - year_mean).alias("x_ny"))
    out = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_cells"), rms("x").alias("rms_raw"),
                                   rms("x_ns").alias("rms_no_station"), rms("x_ny").alias("rms_no_year"))
    raw = F.col("rms_raw")
    return out.withColumns({
        "frac_station": F.when(raw != 0, (raw - F.col("rms_no_station")) / raw),
        "frac_year": F.when(raw != 0, (raw - F.col("rms_no_year")) / raw)})


def daily_variance(series: DataFrame, keys=("region", "measurement")) -> DataFrame:
    """RMS of all observed daily values before and after removing station means or day means.

    ``series`` has the key columns, ``station``, ``year`` and ``vals``. What a mean explains is the
    squared sum of its values over their number, so the series are only added up, per station and per
    day of a year; no daily value is sorted or joined with its mean.
    """
    keys = list(keys)
    observed = F.transform("vals", lambda x: F.when(x.isNotNull(), 1.0).otherwise(0.0))
    rows = series.select(*keys, "station", "year", zero_filled(F.col("vals")).alias("x"), observed.alias("o"))
    total, n = F.sum(observed_sum(F.col("x"))), F.sum(observed_sum(F.col("o")))
    by_station = (rows.groupBy(*keys, "station").agg(n.alias("n"), total.alias("total"), F.sum(dot(F.col("x"), F.col("x"))).alias("squares"))
                  .groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("squares").alias("squares"),
                                      F.sum(F.try_divide(F.col("total") * F.col("total"), F.col("n"))).alias("by_station")))
    explained = F.zip_with(vector_to_array("x"), vector_to_array("o"), lambda x, o: F.try_divide(x * x, o))
    by_day = (rows.groupBy(*keys, "year").agg(Summarizer.sum(array_to_vector("x")).alias("x"), Summarizer.sum(array_to_vector("o")).alias("o"))
              .groupBy(*keys).agg(F.sum(observed_sum(explained)).alias("by_day")))

    def left(explained_by: str) -> Column:
        return F.sqrt(F.greatest(F.col("squares") - F.col(explained_by), F.lit(0.0)) / F.col("n"))

    raw = F.sqrt(F.col("squares") / F.col("n"))
    return by_station.where(F.col("n") > 0).join(by_day, keys).select(
        *keys, F.col("n").cast("bigint").alias("n_values"), raw.alias("rms_raw"),
        left("by_station").alias("rms_no_station"), left("by_day").alias("rms_no_day"),
        F.try_divide(raw - left("by_station"), raw).alias("frac_station"), F.try_divide(raw - left("by_day"), raw).alias("frac_day"))


def alternating_demean(panel: DataFrame, rounds: int = 5, keys=("region", "measurement")) -> DataFrame:
    """Remove year means, then station means, ``rounds`` times, reporting RMS after each step.

    The loop is bounded; each round's panel is checkpointed to the shared checkpoint folder so the
    plan does not grow with the number of rounds.
    """
    keys = list(keys)
    cur = panel.where(F.col("x").isNotNull()).select(*keys, "station", "year", "x")
    reports = [cur.groupBy(*keys).agg(rms("x").alias("rms"))
               .select(*keys, F.lit(0).alias("round"), F.lit("raw").alias("step"), "rms")]
    for r in range(1, rounds + 1):
        for step, by in (("year", "year"), ("station", "station")):
            cur = cur.withColumn("x", F.col("x") - F.avg("x").over(Window.partitionBy(*keys, by)))
            cur = cur.checkpoint(eager=True)
            reports.append(cur.groupBy(*keys).agg(rms("x").alias("rms"))
                           .select(*keys, F.lit(r).alias("round"), F.lit(step).alias("step"), "rms"))
    out = reports[0]
    for rep in reports[1:]:
        out = out.unionByName(rep)
    return out.select(*keys, F.col("round").cast("int"), "step", "rms")


# ---------------------------------------------------------------------------------------------
# Pair co-occurrence.

_PAIR_SCHEMA = ("region string, station_a string, station_b string, m bigint, n1 bigint, "
                "n2 bigint, l bigint")


PAIR_BLOCK_SIZE = 1024


def _day_matrices(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stations, observed 0/1, positive 0/1) for the rows of one side, in station order."""
    pdf = pdf.sort_values("station")
    values = np.stack([np.asarray(v, dtype=np.float64) if v is not None else np.full(DAYS, np.nan)
                       for v in pdf["vals"]])
    obs = ~np.isnan(values)
    pos = obs & (np.nan_to_num(values, nan=0.0) > 0)
    obs, pos = obs.astype(np.float64), pos.astype(np.float64)  # counts stay exact, and products are fast
    return pdf["station"].to_numpy(), obs, pos


def _block_pair_counts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pair counts of one year between two station blocks of a region (or within one block).

    Blocks follow station order, so every station of the lower block precedes every station of
    the higher one and each pair a < b is counted in exactly one group.
    """
    lo, hi = int(pdf["block_a"].iloc[0]), int(pdf["block_b"].iloc[0])
    side_a, side_b = pdf[pdf["block"] == lo], pdf[pdf["block"] == hi]
    if side_a.empty or side_b.empty:
        return pd.DataFrame({c: pd.Series(dtype=t) for c, t in
                             (("region", object), ("station_a", object), ("station_b", object),
                              ("m", "int64"), ("n1", "int64"), ("n2", "int64"), ("l", "int64"))})
    st_a, obs_a, pos_a = _day_matrices(side_a)
    if lo == hi:
        st_b, obs_b, pos_b = st_a, obs_a, pos_a
    else:
        st_b, obs_b, pos_b = _day_matrices(side_b)
    m, n1, n2, l = (np.rint(a @ b.T).astype(np.int64) for a, b in
                    ((obs_a, obs_b), (pos_a, obs_b), (obs_a, pos_b), (pos_a, pos_b)))
    if lo == hi:
        a, b = np.triu_indices(len(st_a), k=1)
    else:
        a, b = np.indices(m.shape).reshape(2, -1)
    keep = m[a, b] > 0
    a, b = a[keep], b[keep]
    return pd.DataFrame({"region": pdf["region"].iloc[0], "station_a": st_a[a], "station_b": st_b[b],
                         "m": m[a, b], "n1": n1[a, b], "n2": n2[a, b], "l": l[a, b]})


def pair_cooccurrence(series: DataFrame, block_size: int = PAIR_BLOCK_SIZE) -> DataFrame:
    """For stations a < b of a region: shared observed days m, days a and b were positive (n1, n2)
    and days both were (l). Pairs that never share a day have no row.

    ``series`` holds (region, station, year, vals) with one row per station and year. The
    stations of a region are numbered in id order and cut into blocks of ``block_size``; each
    (region, year, block pair) is one group whose counts are matrix products of at most two
    blocks' day matrices, so no group grows with the size of a region, and a region with many
    stations spreads over many tasks. A row is copied once per block of its region.
    """
    rows = series.select("region", "station", "year", "vals")
    order = Window.partitionBy("region").orderBy("station")
    blocks = rows.select("region", "station").distinct().select(
        "region", "station", F.floor((F.row_number().over(order) - 1) / block_size).cast("int").alias("block"))
    n_blocks = blocks.groupBy("region").agg(F.max("block").alias("_last"))
    tagged = rows.join(blocks, ["region", "station"]).join(n_blocks, "region")
    other = F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("_other")
    spread = tagged.select("region", "station", "year", "vals", "block", other).select(
        "region", "station", "year", "vals", "block",
        F.least("block", "_other").alias("block_a"), F.greatest("block", "_other").alias("block_b"))
    partial = spread.groupBy("region", "year", "block_a", "block_b").applyInPandas(_block_pair_counts, _PAIR_SCHEMA)
    return partial.groupBy("region", "station_a", "station_b").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("m", "n1", "n2", "l")])


def log_factorial(n: Column) -> Column:
    """ln(n!) for integers n >= 0: exact summation below 20, Stirling's series above.

    The series with terms up to n^-7 is accurate to well below 1e-12 for n >= 20.
    """
    x = n.cast("double")
    stirling = (x * F.log(x) - x + 0.5 * F.log(F.lit(2 * math.pi) * x) + 1 / (12 * x)
                - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5)) - 1 / (1680 * F.pow(x, 7)))
    small = F.aggregate(F.sequence(F.lit(1), F.greatest(n.cast("int"), F.lit(1))), F.lit(0.0),
                        lambda acc, i: acc + F.log(i.cast("double")))
    return F.when(n < 20, small).otherwise(stirling)


def log_binomial(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def log_hypergeometric(m: Column, n1: Column, n2: Column, l: Column) -> Column:
    """ln P(exactly l joint days | m, n1, n2) = ln C(n1, l) + ln C(m - n1, n2 - l) - ln C(m, n2)."""
    return log_binomial(n1, l) + log_binomial(m - n1, n2 - l) - log_binomial(m, n2)


def pair_dependence(cooc: DataFrame, stations: DataFrame, min_days: int = MIN_SHARED_DAYS) -> DataFrame:
    """Every pair a < b of a region's stations, with m (0 without shared days) and
    log_prob_per_day = ln(P) / m (null when m < min_days), plus one diagonal row per station.

    ``stations`` lists (region, station) of the stations that have series; the pair list is the
    result itself, quadratic in stations per region and independent of the number of days.
    """
    a = stations.select("region", F.col("station").alias("station_a"))
    b = stations.select("region", F.col("station").alias("station_b"))
    pairs = a.join(b, "region").where(F.col("station_a") < F.col("station_b"))
    joined = pairs.join(cooc, ["region", "station_a", "station_b"], "left")
    m = F.coalesce(F.col("m"), F.lit(0)).cast("bigint")
    score = F.when(m >= min_days, log_hypergeometric(m, F.col("n1"), F.col("n2"), F.col("l")) / m)
    off = joined.select("region", "station_a", "station_b", m.alias("m"), score.alias("log_prob_per_day"))
    diag = stations.select("region", F.col("station").alias("station_a"), F.col("station").alias("station_b"),
                           F.lit(None).cast("bigint").alias("m"),
                           F.lit(DIAGONAL_SCORE).alias("log_prob_per_day"))
    return off.unionByName(diag)


def mirrored(dependence: DataFrame) -> DataFrame:
    """Every ordered pair (a, b), diagonal included."""
    swapped = dependence.where(F.col("station_a") != F.col("station_b")).select(
        "region", F.col("station_b").alias("station_a"), F.col("station_a").alias("station_b"),
        "m", "log_prob_per_day")
    return dependence.unionByName(swapped)


_COMPONENT_SCHEMA = "region string, k int, station string, share double, loading double"


def _components(pdf: pd.DataFrame, max_components: int) -> pd.DataFrame:
    stations = np.array(sorted(set(pdf["station_a"])))
    n = len(stations)
    if n < 2:
        return pd.DataFrame(columns=["region", "k", "station", "share", "loading"])
    index = {s: i for i, s in enumerate(stations)}
    d = np.zeros((n, n))
    d[pdf["station_a"].map(index).to_numpy(), pdf["station_b"].map(index).to_numpy()] = \
        pdf["log_prob_per_day"].fillna(0.0).to_numpy()
    centred = d - d.mean(axis=0, keepdims=True)
    g = centred.T @ centred
    eigval, eigvec = np.linalg.eigh(g)
    order = np.argsort(eigval, kind="stable")[::-1]
    eigval, eigvec = eigval[order], eigvec[:, order]
    size = np.abs(eigvec)
    idx = np.argmax(size >= size.max(axis=0) - 1e-9, axis=0)  # entries this close tie: the first station decides
    signs = np.sign(eigvec[idx, np.arange(n)])
    signs[signs == 0] = 1.0
    eigvec = eigvec * signs
    total = eigval.sum()
    k = min(max_components, n)
    rows = [(pdf["region"].iloc[0], j + 1, stations[i], float(eigval[j] / total) if total != 0 else None,
             float(eigvec[i, j])) for j in range(k) for i in range(n)]
    return pd.DataFrame(rows, columns=["region", "k", "station", "share", "loading"])


def dependence_components(dependence: DataFrame, max_components: int = 10) -> DataFrame:
    """Column-centred PCA of each region's mirrored dependence matrix (nulls as 0)."""
    return mirrored(dependence).select("region", "station_a", "station_b", "log_prob_per_day") \
        .groupBy("region").applyInPandas(lambda pdf: _components(pdf, max_components), _COMPONENT_SCHEMA)


def component_positions(components: DataFrame) -> DataFrame:
    """Number the stations of a region by their loading on each component, ties by id, as ``position``.

    The last component of a region is left out: centring leaves it without any variance.
    """
    each = Window.partitionBy("region", "k")
    return (components.withColumn("n", F.count(F.lit(1)).over(each)).where(F.col("k") < F.col("n")).drop("n")
            .withColumn("position", F.row_number().over(each.orderBy("loading", "station"))))


def ordered_matrices(dependence: DataFrame, positions: DataFrame) -> DataFrame:
    """Each region's score matrix once for every component, rows and columns in its order of stations.

    One row per ``region``, ``k`` and ``position`` with its ``station`` and ``scores``.
    """
    rows = positions.select("region", "k", F.col("station").alias("station_a"), "position")
    columns = positions.select("region", "k", F.col("station").alias("station_b"), F.col("position").alias("place"))
    cells = mirrored(dependence).join(rows, ["region", "station_a"]).join(columns, ["region", "k", "station_b"])
    in_order = F.sort_array(F.collect_list(F.struct("place", "log_prob_per_day")))
    return cells.groupBy("region", "k", "position", F.col("station_a").alias("station")).agg(
        F.transform(in_order, lambda cell: cell["log_prob_per_day"]).alias("scores"))


def reorder_matrix(dependence: DataFrame) -> DataFrame:
    """Order stations within a region by the mean of their off-diagonal scores (ascending, nulls
    last, ties by id) and label both ends of every ordered pair with that order."""
    cells = mirrored(dependence)
    score = cells.where(F.col("station_a") != F.col("station_b")).groupBy("region", "station_a") \
        .agg(F.avg("log_prob_per_day").alias("score"))
    stations = cells.select("region", "station_a").distinct().join(score, ["region", "station_a"], "left")
    order = F.row_number().over(Window.partitionBy("region").orderBy(F.col("score").asc_nulls_last(),
                                                                     F.col("station_a")))
    ranked = stations.select("region", F.col("station_a").alias("station"), order.alias("order"))
    oa = ranked.select("region", F.col("station").alias("station_a"), F.col("order").alias("order_a"))
    ob = ranked.select("region", F.col("station").alias("station_b"), F.col("order").alias("order_b"))
    return cells.join(oa, ["region", "station_a"]).join(ob, ["region", "station_b"]).select(
        "region", "station_a", "station_b", F.col("order_a").cast("int"), F.col("order_b").cast("int"),
        "log_prob_per_day")


def pair_score_histogram(dependence: DataFrame, bins: int = 100) -> DataFrame:
    """Histogram of -log_prob_per_day over off-diagonal pairs with a score, per region."""
    v = dependence.where((F.col("station_a") != F.col("station_b")) & F.col("log_prob_per_day").isNotNull()) \
        .select("region", (-F.col("log_prob_per_day")).alias("v"))
    return equal_width_histogram(v, "v", "region", bins)


def dependence_by_distance(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Correlation of pair scores with the stations' distance and height difference, per region.

    ``pairs`` has ``region``, ``station_a``, ``station_b`` and ``log_prob_per_day``; pairs without a
    score are left out. A pair counts for the distance if both places are known and for the height if
    both elevations are. A correlation is null with fewer than two pairs or where a side is constant.
    """
    def known(name: str) -> Column:
        return F.when(F.abs(name) < float("inf"), F.col(name))  # NaN is greater than infinity

    placed = stations.select("station", F.radians(known("latitude")).alias("lat"), F.radians(known("longitude")).alias("lon"),
                             F.when(F.col("elevation") != UNKNOWN_ELEVATION, known("elevation")).alias("height"))
    for end in ("a", "b"):
        place = placed.select(F.col("station").alias(f"station_{end}"), F.struct("lat", "lon", "height").alias(end))
        pairs = pairs.join(place, f"station_{end}", "left")
    chord = (F.pow(F.sin((F.col("a.lat") - F.col("b.lat")) / 2), 2)
             + F.cos("a.lat") * F.cos("b.lat") * F.pow(F.sin((F.col("a.lon") - F.col("b.lon")) / 2), 2))
    scored = pairs.where(F.col("log_prob_per_day").isNotNull()).select(
        "region", F.col("log_prob_per_day").alias("score"),
        F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord))).alias("distance"),  # in units of the earth's diameter
        F.abs(F.col("a.height") - F.col("b.height")).alias("height"))

    def correlation(other: str) -> Column:
        score = F.when(F.col(other).isNotNull(), F.col("score"))
        varies = (F.min(score) < F.max(score)) & (F.min(other) < F.max(other))
        return F.when(varies, F.try_divide(F.covar_pop(score, other), F.stddev_pop(score) * F.stddev_pop(other)))

    return scored.groupBy("region").agg(
        F.count("distance").alias("n_distance"), correlation("distance").alias("corr_distance"),
        F.count("height").alias("n_height"), correlation("height").alias("corr_height"))
