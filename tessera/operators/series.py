"""Yearly series with gaps, in array form ``vals array<double>`` (null = gap).

Statistics per measurement (or any group columns): gap counts, moments, per-day profiles, exact
and approximate tail percentiles, the empirical CDF, the gap-aware covariance, long form and
per-station summaries. Value distributions aggregate per distinct value first; half-float data
has at most 65,536 distinct values, so the ordered step works on a table bounded by that, not by
the number of observations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tessera.functions.shipping import ship_by_value
from tessera.sources.packed import DAYS, MONTH_DAYS, gap_count, monthly_sums, packed_reason, small_batches, unpack_vectors

ship_by_value(__name__)

SERIES_KEYS = ["station", "measurement", "year"]
SERIES_COLUMNS = ["station", "measurement", "year", "latitude", "longitude", "elevation", "vals",
                  "n_missing"]
OPEN_GROUPS = 8  # groups whose matrices a task holds at a time
MEASUREMENTS = ["TMAX", "TMIN", "TOBS", "PRCP", "SNOW", "SNWD"]


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products of two equally long arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def zero_filled(vals: Column) -> Column:
    return F.transform(vals, lambda x: F.coalesce(x, F.lit(0.0)))


def observed_sum(values: Column) -> Column:
    """Sum of the non-null elements (0 for none)."""
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0)))


# ---------------------------------------------------------------------------------------------
# Unpacking and choosing one series per station, measurement and year.

def split_packed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows with a reason)."""
    with_reason = rows.withColumn("reason", packed_reason())
    usable = with_reason.where(F.col("reason").isNull()).drop("reason")
    rejected = with_reason.where(F.col("reason").isNotNull())
    return usable, rejected


def chosen_rows(rows: DataFrame) -> DataFrame:
    """One packed row per (station, measurement, year), with its ``n_missing``: the usable row with
    most observed days, ties by the smaller vector bytes (unsigned order)."""
    usable, _ = split_packed(rows.select("station", "measurement", "year", "latitude", "longitude",
                                         "elevation", "vector"))
    best = F.min(F.struct("n_missing", "vector", "latitude", "longitude", "elevation"))
    return usable.withColumn("n_missing", gap_count()).groupBy(*SERIES_KEYS).agg(best.alias("b")).select(
        *SERIES_KEYS, "b.latitude", "b.longitude", "b.elevation", "b.vector", "b.n_missing")


def unpack_series(rows: DataFrame) -> DataFrame:
    """One series per (station, measurement, year), as :func:`chosen_rows` picks it.

    Rows are picked in packed form, so the shuffle carries 730 bytes a row; only the chosen ones are
    unpacked.
    """
    return unpack_vectors(chosen_rows(rows).drop("n_missing")).select(*SERIES_COLUMNS)


def series_gaps(rows: DataFrame) -> DataFrame:
    """``n_missing`` of the series that :func:`unpack_series` picks, without any values."""
    usable, _ = split_packed(rows.select(*SERIES_KEYS, "vector"))
    return usable.select(*SERIES_KEYS, gap_count().alias("n_missing")).groupBy(*SERIES_KEYS).agg(
        F.min("n_missing").alias("n_missing"))


def base_series(series: DataFrame, max_missing: int = 50) -> DataFrame:
    return series.where(F.col("n_missing") <= max_missing)


# ---------------------------------------------------------------------------------------------
# Distributions of values.

def observed_values(series: DataFrame, group: Sequence[str] = ("measurement",)) -> DataFrame:
    return series.select(*group, F.explode("vals").alias("value")).where(F.col("value").isNotNull())


def gap_distribution(series: DataFrame) -> DataFrame:
    return series.groupBy("measurement", "n_missing").agg(F.count(F.lit(1)).alias("n_series"))


def overall_moments(series: DataFrame) -> DataFrame:
    """Per measurement: series, observed values, their mean and population standard deviation."""
    per_series = series.groupBy("measurement").agg(F.count(F.lit(1)).alias("n_series"))
    values = observed_values(series).groupBy("measurement").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"))
    return per_series.join(values, "measurement").select("measurement", "n_series", "n_values",
                                                          "mean", "std")


def value_counts(series: DataFrame) -> DataFrame:
    """Occurrences per (measurement, distinct value), with the running share of values <= it."""
    counts = observed_values(series).groupBy("measurement", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("measurement").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("n").over(Window.partitionBy("measurement"))
    return counts.withColumn("cum", F.sum("n").over(w)).withColumn("total", total) \
        .withColumn("cdf", F.col("cum") / F.col("total"))


def value_cdf(series: DataFrame) -> DataFrame:
    return value_counts(series).select("measurement", "value", "n", "cdf")


def tail_percentiles(series: DataFrame, ps: Sequence[float] = (0.001, 0.01, 0.99, 0.999)) -> DataFrame:
    """Exact p-points: the smallest observed value whose share of values <= it is at least p."""
    counts = value_counts(series)
    # cum / total >= p is tested in integers, with p in millionths, so boundaries are exact.
    ps_col = F.explode(F.array(*[F.struct(F.lit(float(p)).alias("p"),
                                          F.lit(int(round(p * 1_000_000))).cast("bigint").alias("ppm"))
                                 for p in ps])).alias("q")
    with_p = counts.select("*", ps_col).where(
        F.col("cum") * 1_000_000 >= F.col("q.ppm") * F.col("total"))
    return with_p.groupBy(F.col("measurement"), F.col("q.p").alias("p")).agg(F.min("value").alias("value"))


def tail_percentiles_approx(series: DataFrame, ps: Sequence[float] = (0.001, 0.01, 0.99, 0.999),
                            accuracy: int = 20000) -> DataFrame:
    """Sketch-based p-points (observed values, rank error about 1 / accuracy)."""
    values = observed_values(series)
    approx = values.groupBy("measurement").agg(
        F.percentile_approx("value", [float(p) for p in ps], accuracy).alias("v"))
    return approx.select("measurement", F.posexplode("v").alias("i", "value")) \
        .withColumn("p", F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("i") + 1)) \
        .select("measurement", "p", "value")


def series_maxima(series: DataFrame) -> DataFrame:
    m = F.array_max("vals")
    return series.where(m.isNotNull()).groupBy("measurement").agg(
        F.max(m).alias("max_value"), F.sum(m).alias("sum_of_maxima"),
        F.count(F.lit(1)).alias("n_series"))


def position_profile(series: DataFrame, keys: Sequence[str] = ("measurement",)) -> DataFrame:
    """Per group (default: measurement) and day: count, sum, mean, population variance, and the
    mean -/+ one standard deviation."""
    keys = list(keys)
    values = series.select(*keys, F.posexplode("vals").alias("pos", "value")) \
        .where(F.col("value").isNotNull())
    prof = values.groupBy(*keys, "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.avg("value").alias("mean"),
        F.var_pop("value").alias("var"))
    sd = F.sqrt("var")
    return prof.select(*keys, F.col("pos").cast("int"), "n", "total", "mean", "var",
                       (F.col("mean") - sd).alias("low"), (F.col("mean") + sd).alias("high"))


def mean_vectors(profile: DataFrame, keys: Sequence[str] = ("measurement",)) -> DataFrame:
    """Per group the 365 profile means in day order, 0 where a day has no value."""
    days = F.sequence(F.lit(0), F.lit(DAYS - 1))
    entries = F.map_from_entries(F.collect_list(F.struct("pos", "mean")))
    return profile.groupBy(*keys).agg(entries.alias("_m")).select(
        *keys,
        F.transform(days, lambda p: F.coalesce(F.element_at(F.col("_m"), p), F.lit(0.0))).alias("mu"))


# ---------------------------------------------------------------------------------------------
# Gap-aware covariance.

def _gram_schema(series: DataFrame, keys: Sequence[str]) -> StructType:
    return StructType([series.schema[k] for k in keys] + [
        StructField("i", IntegerType()), StructField("o", ArrayType(DoubleType())),
        StructField("no", ArrayType(DoubleType()))])


def _gram_partials(batches, keys: Sequence[str]):
    """Per Arrow batch and group: O = ZᵀZ and NO = MᵀM for the zero-filled batch Z and its
    0/1 mask M. Partial matrices of one task are added before they are emitted. With more than
    ``OPEN_GROUPS`` groups, those so far are emitted, so rows should come sorted by group."""
    keys = list(keys)
    acc: dict[tuple, list[np.ndarray]] = {}
    key_types = None
    for batch in small_batches(batches):
        key_types = [batch.schema.field(k).type for k in keys]
        flat = batch.column("vals").flatten()
        width = len(flat) // batch.num_rows
        values = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, width)
        mask = ~np.asarray(flat.is_null().to_numpy(zero_copy_only=False)).reshape(batch.num_rows, width)
        values = np.where(mask, values, 0.0)
        key_frame = pa.Table.from_batches([batch.select(keys)]).to_pandas()
        for group, rows in key_frame.groupby(keys, sort=False, dropna=False).indices.items():
            group = group if isinstance(group, tuple) else (group,)
            z, k = values[rows], mask[rows].astype(np.float64)
            o, no = z.T @ z, k.T @ k
            if group in acc:
                acc[group][0] += o
                acc[group][1] += no
            else:
                if len(acc) >= OPEN_GROUPS:
                    for done in list(acc):
                        yield _gram_rows(done, acc.pop(done), keys, key_types)
                acc[group] = [o, no]
    for group, sums in acc.items():
        yield _gram_rows(group, sums, keys, key_types)


def _gram_rows(group: tuple, sums: list[np.ndarray], keys: list[str], key_types: list[pa.DataType]) -> pa.RecordBatch:
    width = len(sums[0])
    key_cols = [pa.array([g] * width, type=t) for g, t in zip(group, key_types)]
    return pa.RecordBatch.from_arrays([*key_cols, pa.array(np.arange(width, dtype=np.int32)), *map(_rows, sums)],
                                      names=[*keys, "i", "o", "no"])


def _rows(matrix: np.ndarray) -> pa.Array:
    n = matrix.shape[0]
    return pa.ListArray.from_arrays(pa.array(np.arange(0, (n + 1) * n, n, dtype=np.int32)),
                                    pa.array(matrix.ravel()))


def gram_sums(series: DataFrame, keys: Sequence[str] = ("measurement",),
              cluster_by: Sequence[str] | None = None) -> DataFrame:
    """Per group (default: measurement) and day i, the rows O[i, :] and NO[i, :] summed over all
    series of the group.

    Each task emits one partial row per (group it saw, i); the partials are summed element-wise by
    the JVM vector summarizer with partial aggregation. With a handful of groups that is
    tasks × groups × 365 short rows whatever the number of series. With many groups (say region
    and measurement), pass ``cluster_by`` columns that vary within a group (station, year): the
    series are then range-partitioned by the group keys and those columns, so each task holds a
    contiguous slice of few groups, and a group too large for one task is split over many. They are
    sorted there, so a task holds the matrices of a few groups at a time, however many there are.
    """
    keys = list(keys)
    schema = _gram_schema(series, keys)
    if cluster_by:
        series = series.repartitionByRange(*keys, *cluster_by).sortWithinPartitions(*keys)
    partial = series.select(*keys, "vals").mapInArrow(lambda it: _gram_partials(it, keys), schema)
    summed = partial.groupBy(*keys, "i").agg(
        Summarizer.sum(array_to_vector("o")).alias("o"), Summarizer.sum(array_to_vector("no")).alias("no"))
    return summed.select(*keys, "i", vector_to_array("o").alias("o"), vector_to_array("no").alias("no"))


def covariance_with_gaps(series: DataFrame, profile: DataFrame,
                         keys: Sequence[str] = ("measurement",),
                         cluster_by: Sequence[str] | None = None) -> DataFrame:
    """cov[i, j] = (sum of x_i x_j over series observing both) / n_both - mu_i mu_j, per group.

    mu comes from all series observing each day, so this is not the ordinary pairwise
    covariance; it is null where no series observes both days.
    """
    keys = list(keys)
    sums = gram_sums(series, keys, cluster_by)
    mu = mean_vectors(profile, keys)
    cells = sums.select(*keys, "i", F.posexplode(F.arrays_zip("o", "no")).alias("j", "c"))
    with_mu = cells.join(mu, keys)
    n_both = F.col("c.no").cast("bigint")
    mu_i = F.element_at("mu", F.col("i") + 1)
    mu_j = F.element_at("mu", F.col("j") + 1)
    cov = F.when(n_both > 0, F.col("c.o") / F.col("c.no") - mu_i * mu_j)
    return with_mu.select(*keys, F.col("i").cast("int"), F.col("j").cast("int"),
                          n_both.alias("n_both"), cov.alias("cov"))


# ---------------------------------------------------------------------------------------------
# Long form and per-station summaries.

def series_to_long(series: DataFrame) -> DataFrame:
    """One row per observed day, with its calendar date (29 February omitted) and the day count
    from the station's first year of that measurement."""
    first = F.min("year").over(Window.partitionBy("station", "measurement"))
    with_first = series.select("station", "measurement", "year", "vals", first.alias("min_year"))
    long = with_first.select("station", "measurement", "year", "min_year",
                             F.posexplode("vals").alias("pos", "value")).where(F.col("value").isNotNull())
    leap = ((F.col("year") % 4 == 0) & (F.col("year") % 100 != 0)) | (F.col("year") % 400 == 0)
    shift = F.when(leap & (F.col("pos") >= 59), 1).otherwise(0)
    date = F.date_add(F.make_date(F.col("year"), F.lit(1), F.lit(1)), F.col("pos") + shift)
    return long.select("station", "measurement", "year", F.col("pos").cast("int"), date.alias("date"),
                       ((F.col("year") - F.col("min_year")) * DAYS + F.col("pos")).cast("int").alias("day"),
                       "value")


def monthly_climate(packed: DataFrame) -> DataFrame:
    """Mean daily temperatures in °C and expected rain in mm of every region and month.

    ``packed`` has ``region``, ``measurement`` and packed rows of TMAX, TMIN and PRCP in tenths. Every
    observed day weighs the same; a measurement without any is null. All three come from one pass.
    """
    def mean(measurement: str) -> Column:
        own = F.col("measurement") == measurement
        return F.try_divide(F.sum(F.when(own, F.col("m.total"))), F.sum(F.when(own, F.col("m.n_days")))) / 10

    days = F.element_at(F.array(*[F.lit(n) for n in MONTH_DAYS]), F.col("month"))
    months = monthly_sums(packed).select("region", "measurement", F.posexplode("months").alias("place", "m"))
    return (months.where(F.col("m.n_days") > 0).groupBy("region", (F.col("place") + 1).alias("month"))
            .agg(mean("TMAX").alias("tmax_c"), mean("TMIN").alias("tmin_c"), mean("PRCP").alias("rain"))
            .select("region", "month", "tmax_c", "tmin_c", (F.col("rain") * days).alias("prcp_mm")))


def climate_trend(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Change per decade of each region and measurement, in stored units.

    The slope is the least-squares fit of all observed daily values with a level of its own for each
    station and day of the year. A station is thus compared only with itself on the same date, and
    stations that open, close or miss days do not disturb the trend. It is null where no station has
    values of the same day in two years. ``stations`` has ``station`` and ``region``; series of other
    stations are left out.
    """
    # All years of a station go to one task as arrays, so the daily values are never shuffled.
    years = series.select("station", "measurement", "year", "vals").repartition("station", "measurement")
    values = years.select("station", "measurement", "year", F.posexplode("vals").alias("pos", "value"))
    year = F.col("year").cast("bigint") - 1950  # small numbers keep the sums exact
    levels = values.where(F.col("value").isNotNull()).groupBy("station", "measurement", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"),
        F.sum(year).alias("y"), F.sum(year * year).alias("yy"),
        F.sum("value").alias("v"), F.sum(F.col("value") * year).alias("vy"))
    per_station = levels.groupBy("station", "measurement").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum(F.col("vy") - F.col("v") * F.col("y") / F.col("n")).alias("joint"),
        F.sum((F.col("n") * F.col("yy") - F.col("y") * F.col("y")) / F.col("n")).alias("spread"))
    return per_station.join(stations.select("station", "region"), "station").groupBy("region", "measurement").agg(
        F.min("first").cast("int").alias("first_year"), F.max("last").cast("int").alias("last_year"),
        F.sum("n").alias("n_values"), F.try_divide(10 * F.sum("joint"), F.sum("spread")).alias("trend_per_decade"))


def station_observed_days(series: DataFrame) -> DataFrame:
    return series.groupBy("station", "measurement").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum(DAYS - F.col("n_missing")).cast("bigint").alias("n_days"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def station_means(series: DataFrame) -> DataFrame:
    """Per station and measurement: series count, observed values and their mean."""
    n_obs = DAYS - F.col("n_missing")
    agg = series.groupBy("station", "measurement").agg(
        F.count(F.lit(1)).alias("n_years"), F.sum(n_obs).cast("bigint").alias("n_values"),
        F.sum(observed_sum(F.col("vals"))).alias("_total"))
    return agg.withColumn("mean_value", F.when(F.col("n_values") > 0, F.col("_total") / F.col("n_values"))) \
        .drop("_total")


def min_max_scale(df: DataFrame, value: str, group: str | Sequence[str], name: str = "scaled") -> DataFrame:
    """(v - lo) / (hi - lo) with lo, hi taken over the group; null when hi = lo."""
    keys = [group] if isinstance(group, str) else list(group)
    ends = df.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    return df.join(ends, keys).withColumn(name, F.when(hi != lo, (F.col(value) - lo) / (hi - lo))).drop("_lo", "_hi")
