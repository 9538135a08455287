"""Weather-series jobs: unpack and pack, statistics, components, fits, station summaries, panels
and station-pair dependence.

Series are unpacked once per job and written to the work folder before several branches of the
plan read them, so the Arrow decoding never runs twice. Fitted statistics are written as tables
keyed (partitioned) by measurement and read back by the decomposition job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import decomposition as dec
from tessera.operators import dependence as dep
from tessera.operators import series as ser
from tessera.operators.relational import top_k_per_group
from tessera.session import output_path, write_table
from tessera.sources.packed import pack_vectors
from tessera.sources.tables import read_table

SERIES_COLUMNS = ser.SERIES_COLUMNS
DECOMPOSED_COLUMNS = ["station", "measurement", "year", "latitude", "longitude", "elevation", "total_var",
                      "res_mean", "res_1", "res_2", "res_3", "coeff_1", "coeff_2", "coeff_3"]


def weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_series")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpacked series, one per station, measurement and year (lazy)."""
    return ser.unpack_series(weather_rows(spark, data_dir))


def stored_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpacked series written once, partitioned by measurement, and read back."""
    path = output_path(spark, "weather_series_unpacked", out_dir)
    return write_table(series(spark, data_dir), path, ["measurement"]).select(*SERIES_COLUMNS)


def base(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.base_series(stored_series(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Unpacking, packing and distributions.

def unpack_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable rows go to a quarantine with their reason; the series table is written."""
    _, rejected = ser.split_packed(weather_rows(spark, data_dir))
    write_table(rejected.select("station", "measurement", "year", "reason"),
                output_path(spark, "weather_quarantine", out_dir))
    return stored_series(spark, data_dir, out_dir)


def pack_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Series written back in packed form, partitioned by measurement."""
    packed = pack_vectors(series(spark, data_dir).select("station", "measurement", "year", "vals")) \
        .select("station", "measurement", "year", "vector")
    return write_table(packed, output_path(spark, "weather_packed", out_dir), ["measurement"]) \
        .select("station", "measurement", "year", "vector")


# Gaps per chosen series in SQL: a half float is NaN when its five exponent bits are all set and
# its ten mantissa bits are not all zero; in the little-endian hex text of the vector, day p's
# high byte is at characters 4p+3..4p+4 and its low byte at 4p+1..4p+2. The chosen row of a key
# has the fewest gaps, so its count is the minimum over the key's usable rows.
SERIES_GAPS_SQL = r"""
WITH r AS (SELECT station, measurement, year, hex(vector) AS h FROM weather_series
           WHERE vector IS NOT NULL AND octet_length(vector) = 730),
g AS (SELECT station, measurement, year,
             len(list_filter(range(365), lambda p:
                 (('0x' || substr(h, 4 * p + 3, 2))::INTEGER & 124) = 124
                 AND ((('0x' || substr(h, 4 * p + 3, 2))::INTEGER & 3) <> 0
                      OR substr(h, 4 * p + 1, 2) <> '00'))) AS n_missing
      FROM r),
s AS (SELECT station, measurement, year, min(n_missing) AS n_missing FROM g
      GROUP BY station, measurement, year)
"""

# Series values in SQL: day p's 16 bits are read from the hex text as above and decoded as an
# IEEE half float: sign bit, five exponent bits (bias 15), ten mantissa bits; exponent 0 is
# subnormal (m * 2^-24); exponent 31 is infinity or, with a mantissa, NaN (a gap). Per key the
# row with fewest gaps wins, ties by the smaller vector bytes.
SERIES_VALUES_SQL = r"""
WITH r AS (SELECT station, measurement, year, vector, hex(vector) AS h FROM weather_series
           WHERE vector IS NOT NULL AND octet_length(vector) = 730),
d AS (SELECT station, measurement, year, vector,
             list_transform(range(365), lambda p: ('0x' || substr(h, 4 * p + 3, 2) || substr(h, 4 * p + 1, 2))::INTEGER) AS bits
      FROM r),
v AS (SELECT station, measurement, year, vector,
             list_transform(bits, lambda b: CASE
                 WHEN (b >> 10) & 31 = 31 THEN CASE WHEN b & 1023 = 0
                     THEN CASE WHEN b >> 15 = 1 THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END
                 WHEN (b >> 10) & 31 = 0 THEN (1 - 2 * (b >> 15)) * (b & 1023) * pow(2, -24)
                 ELSE (1 - 2 * (b >> 15)) * (1024 + (b & 1023)) * pow(2, ((b >> 10) & 31) - 25) END) AS vals
      FROM d),
c AS (SELECT *, len(list_filter(vals, lambda x: x IS NULL)) AS n_missing FROM v),
s AS (SELECT station, measurement, year, arg_min(vals, (n_missing, vector)) AS vals, min(n_missing) AS n_missing
      FROM c GROUP BY station, measurement, year)
"""

OVERALL_MOMENTS_SQL = SERIES_VALUES_SQL + """
, b AS (SELECT * FROM s WHERE n_missing <= 50),
x AS (SELECT measurement, unnest(vals) AS value FROM b)
SELECT n.measurement, n.n_series, x2.n_values, x2.mean, x2.std
FROM (SELECT measurement, count(*) AS n_series FROM b GROUP BY measurement) n
JOIN (SELECT measurement, count(value) AS n_values, avg(value) AS mean, stddev_pop(value) AS std
      FROM x WHERE value IS NOT NULL GROUP BY measurement) x2 ON n.measurement = x2.measurement
"""

SERIES_MAXIMA_SQL = SERIES_VALUES_SQL + """
SELECT measurement, max(m) AS max_value, sum(m) AS sum_of_maxima, count(*) AS n_series
FROM (SELECT measurement, list_max(vals) AS m FROM s) WHERE m IS NOT NULL GROUP BY measurement
"""

VALUE_CDF_SQL = SERIES_VALUES_SQL + """
, x AS (SELECT measurement, unnest(vals) AS value FROM s WHERE n_missing <= 50),
n AS (SELECT measurement, value, count(*) AS n FROM x WHERE value IS NOT NULL GROUP BY measurement, value)
SELECT measurement, value, n,
       sum(n) OVER (PARTITION BY measurement ORDER BY value) / sum(n) OVER (PARTITION BY measurement) AS cdf
FROM n
"""

POSITION_PROFILE_SQL = SERIES_VALUES_SQL + """
, x AS (SELECT measurement, unnest(range(365)) AS pos, unnest(vals) AS value FROM s WHERE n_missing <= 50),
a AS (SELECT measurement, pos, count(*) AS n, sum(value) AS total, avg(value) AS mean, var_pop(value) AS var
      FROM x WHERE value IS NOT NULL GROUP BY measurement, pos)
SELECT measurement, CAST(pos AS INTEGER) AS pos, n, total, mean, var, mean - sqrt(var) AS low, mean + sqrt(var) AS high
FROM a
"""

STATION_SUMMARY_SQL = SERIES_VALUES_SQL + """
, x AS (SELECT station, measurement, unnest(vals) AS value FROM s),
a AS (SELECT station, measurement, count(value) AS n_values, avg(value) AS mean_value FROM x
      GROUP BY station, measurement),
y AS (SELECT station, measurement, count(*) AS n_years FROM s GROUP BY station, measurement)
SELECT y.station, y.measurement, y.n_years, a.n_values, a.mean_value, st.name, st.region, st.latitude, st.longitude
FROM y JOIN a ON a.station = y.station AND a.measurement = y.measurement
LEFT JOIN stations st ON st.station = y.station
"""

STATION_MEAN_SCALED_SQL = SERIES_VALUES_SQL + """
, x AS (SELECT station, measurement, unnest(vals) AS value FROM s),
m AS (SELECT station, measurement, avg(value) AS mean_value FROM x
      GROUP BY station, measurement HAVING count(value) > 0),
b AS (SELECT measurement, min(mean_value) AS lo, max(mean_value) AS hi FROM m GROUP BY measurement)
SELECT m.station, m.measurement, m.mean_value,
       CASE WHEN b.hi = b.lo THEN NULL ELSE (m.mean_value - b.lo) / (b.hi - b.lo) END AS scaled
FROM m JOIN b ON m.measurement = b.measurement
"""

TAIL_PERCENTILES_SQL = SERIES_VALUES_SQL + """
, x AS (SELECT measurement, unnest(vals) AS value FROM s WHERE n_missing <= 50),
n AS (SELECT measurement, value, count(*) AS n FROM x WHERE value IS NOT NULL GROUP BY measurement, value),
w AS (SELECT measurement, value, sum(n) OVER (PARTITION BY measurement ORDER BY value) AS cum,
             sum(n) OVER (PARTITION BY measurement) AS total FROM n),
q AS (SELECT unnest([0.001, 0.01, 0.99, 0.999]::DOUBLE[]) AS p)
SELECT w.measurement, q.p, min(w.value) AS value FROM w, q
WHERE w.cum * 1000000 >= CAST(round(q.p * 1000000) AS BIGINT) * w.total GROUP BY w.measurement, q.p
"""

GAP_DISTRIBUTION_SQL = SERIES_GAPS_SQL + """
SELECT measurement, CAST(n_missing AS INTEGER) AS n_missing, count(*) AS n_series
FROM s GROUP BY measurement, n_missing
"""

STATION_OBSERVED_DAYS_SQL = SERIES_GAPS_SQL + """
SELECT station, measurement, count(*) AS n_years, sum(365 - n_missing) AS n_days,
       min(year) AS first_year, max(year) AS last_year
FROM s GROUP BY station, measurement
"""


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.gap_distribution(ser.series_gaps(weather_rows(spark, data_dir))).select(
        "measurement", F.col("n_missing").cast("int"), "n_series")


def overall_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.overall_moments(ser.base_series(series(spark, data_dir)))


def tail_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.tail_percentiles(ser.base_series(series(spark, data_dir)))


def tail_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.tail_percentiles_approx(ser.base_series(series(spark, data_dir)))


def value_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.value_cdf(ser.base_series(series(spark, data_dir)))


def series_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.series_maxima(series(spark, data_dir))


def position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.position_profile(ser.base_series(series(spark, data_dir)))


def covariance_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return ser.covariance_with_gaps(b, ser.position_profile(b))


def pca(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return dec.pca_from_covariance(ser.covariance_with_gaps(b, ser.position_profile(b)))


def variance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return dec.variance_share(pca(spark, data_dir))


REGION_KEYS = ["region", "measurement"]


def _region_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base series of stations listed with a region, with that region."""
    regions = stations(spark, data_dir).select("station", "region").where(F.col("region").isNotNull())
    return base(spark, data_dir).select("station", "measurement", "year", "vals").join(regions, "station")


def _region_fit(b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(profile, components) per region and measurement, with gap-aware covariance."""
    profile = ser.position_profile(b, REGION_KEYS)
    cov = ser.covariance_with_gaps(b, profile, REGION_KEYS, cluster_by=["station", "year"])
    return profile, dec.pca_from_covariance(cov, keys=REGION_KEYS)


def region_pca(spark: SparkSession, data_dir: str, n_components: int = 5) -> DataFrame:
    """Principal components of the yearly series of each region and measurement separately.

    Stations of one region share weather, so a region is the unit in which a few components
    describe most of the yearly variation. The covariance is gap-aware as for the network-wide
    components; per region and measurement the result lists the number of base series and, for
    k = 1..n_components, the eigenvalue and the cumulative share of variance.
    """
    b = _region_series(spark, data_dir)
    _, comps = _region_fit(b)
    shares = dec.variance_share(comps, REGION_KEYS)
    n_series = b.groupBy(*REGION_KEYS).agg(F.count(F.lit(1)).alias("n_series"))
    top = comps.where(F.col("k") <= n_components).join(shares, REGION_KEYS + ["k"]).join(n_series, REGION_KEYS)
    return top.select("region", "measurement", "n_series", F.col("k").cast("int"), "eigenvalue", "share")


def region_basis(spark: SparkSession, data_dir: str, n_components: int = 3) -> DataFrame:
    """Per region and measurement: the profile mean ``mu`` and the first components ``basis``."""
    b = _region_series(spark, data_dir)
    profile, comps = _region_fit(b)
    return dec.top_basis(comps, ser.mean_vectors(profile, REGION_KEYS), n_components, REGION_KEYS)


def region_residuals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decompose every base series on its own region's mean and top three components.

    The same residuals as the network-wide decomposition (res_mean, then res_1..res_3 after one,
    two and three components, and the coefficients), but each series is fitted with the basis of
    its region and measurement, which shows how much better local components describe a station.
    All base series of listed stations are kept, whatever their res_mean. The basis is written
    once and read back, so the covariance and the eigen-solves are not recomputed for the join.
    """
    b = _region_series(spark, data_dir)
    profile, comps = _region_fit(b)
    basis = write_table(dec.top_basis(comps, ser.mean_vectors(profile, REGION_KEYS), 3, REGION_KEYS),
                        output_path(spark, "weather_region_basis", out_dir))
    rows = dec.decompose(b, basis, keys=REGION_KEYS)
    return rows.select("region", "station", "measurement", "year", "total_var", "res_mean", "res_1", "res_2",
                       "res_3", "coeff_1", "coeff_2", "coeff_3")


# ---------------------------------------------------------------------------------------------
# The statistics job and the decomposition job that reuses its saved tables.

@dataclass(frozen=True)
class StatisticsTables:
    series: str
    summary: str
    profile: str
    covariance: str
    components: str


def fit_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> StatisticsTables:
    """Unpack (quarantining unusable rows) and write summary, profile, covariance and components."""
    _, rejected = ser.split_packed(weather_rows(spark, data_dir))
    write_table(rejected.select("station", "measurement", "year", "reason"),
                output_path(spark, "weather_quarantine", out_dir))
    paths = StatisticsTables(*(output_path(spark, f"weather_{n}", out_dir) for n in
                               ("series", "summary", "profile", "covariance", "components")))
    all_series = write_table(series(spark, data_dir), paths.series, ["measurement"])
    b = ser.base_series(all_series)
    profile = write_table(ser.position_profile(b), paths.profile, ["measurement"])
    cov = write_table(ser.covariance_with_gaps(b, profile), paths.covariance, ["measurement"])
    comps = write_table(dec.pca_from_covariance(cov), paths.components, ["measurement"])
    moments = ser.overall_moments(b)
    pct = ser.tail_percentiles(b).groupBy("measurement").pivot("p", [0.001, 0.01, 0.99, 0.999]) \
        .agg(F.first("value"))
    pct = pct.toDF("measurement", "p001", "p01", "p99", "p999")
    top5 = dec.variance_share(comps).where(F.col("k") == 5).select("measurement", F.col("share").alias("var_top5"))
    summary = moments.join(pct, "measurement", "left").join(top5, "measurement", "left")
    write_table(summary, paths.summary, ["measurement"])
    return paths


def weather_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    paths = fit_statistics(spark, data_dir, out_dir)
    return spark.read.parquet(paths.summary).select(
        "measurement", "n_series", "n_values", "mean", "std", "p001", "p01", "p99", "p999", "var_top5")


def load_basis(spark: SparkSession, paths: StatisticsTables, n_components: int = 3) -> DataFrame:
    """Profile means and the first components, read back from the saved statistics."""
    profile = spark.read.parquet(paths.profile)
    comps = spark.read.parquet(paths.components)
    return dec.top_basis(comps, ser.mean_vectors(profile), n_components)


def _basis(b: DataFrame) -> DataFrame:
    profile = ser.position_profile(b)
    comps = dec.pca_from_covariance(ser.covariance_with_gaps(b, profile))
    return dec.top_basis(comps, ser.mean_vectors(profile))


def project_series(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return dec.project(b, _basis(b)).select("station", "measurement", "year", "coeff_1", "coeff_2", "coeff_3")


def reconstruct_series(spark: SparkSession, data_dir: str) -> DataFrame:
    b = base(spark, data_dir)
    return dec.reconstruct(b, _basis(b)).select("station", "measurement", "year", "k", "recon")


def decompose_residuals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the statistics, reload them, decompose every base series, keep res_mean < 1,
    and write the decomposed table partitioned by measurement."""
    paths = fit_statistics(spark, data_dir, out_dir)
    b = ser.base_series(spark.read.parquet(paths.series).select(*SERIES_COLUMNS))
    decomposed = dec.decompose(b, load_basis(spark, paths)).where(F.col("res_mean") < 1)
    out = write_table(decomposed.select(*DECOMPOSED_COLUMNS),
                      output_path(spark, "weather_decomposed", out_dir), ["measurement"])
    return out.select(*DECOMPOSED_COLUMNS)


def _decomposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decomposed rows (res_mean < 1), computed once and written for the jobs built on them,
    so the covariance, components and fits are not recomputed for every branch of a plan."""
    b = base(spark, data_dir)
    rows = dec.decompose(b, _basis(b)).where(F.col("res_mean") < 1).select(*DECOMPOSED_COLUMNS)
    return write_table(rows, output_path(spark, "weather_decomposed_rows")).select(*DECOMPOSED_COLUMNS)


def rank_exemplars(spark: SparkSession, data_dir: str, cutoff: float = 0.4, k: int = 12) -> DataFrame:
    """Best and worst fits by res_3, and the extreme holders of each coefficient among rows whose
    residual for that component is below ``cutoff``, as one ranked table."""
    rows = _decomposed(spark, data_dir)
    lists = [("best_fit", "res_3", True, None), ("worst_fit", "res_3", False, None)]
    for i in (1, 2, 3):
        lists += [(f"coeff_{i}_high", f"coeff_{i}", False, f"res_{i}"),
                  (f"coeff_{i}_low", f"coeff_{i}", True, f"res_{i}")]
    # One pass: every row offers itself to each list it qualifies for.
    offers = F.array(*[
        F.struct(F.lit(name).alias("list"), F.col(col).alias("value"),
                 (F.col(col) if ascending else -F.col(col)).alias("key"),
                 (F.col(col).isNotNull() & (F.col(gate) < cutoff if gate else F.lit(True))).alias("ok"))
        for name, col, ascending, gate in lists])
    candidates = rows.select("measurement", "station", "year", F.inline(offers)).where(F.col("ok"))
    ranked = top_k_per_group(candidates, k, [F.col("key"), F.col("station"), F.col("year")],
                             ["measurement", "list"])
    return ranked.select("measurement", "list", F.col("rank").cast("int"), "station", "year", "value")


def harmonic_fit(spark: SparkSession, data_dir: str, max_frequency: int = 2) -> DataFrame:
    return dec.harmonic_fit(series(spark, data_dir), max_frequency).select(
        "station", "measurement", "year", "coeffs", "n_missing")


def harmonic_error(spark: SparkSession, data_dir: str) -> DataFrame:
    b = ser.base_series(series(spark, data_dir)).select("station", "measurement", "year", "vals")
    return dec.harmonic_error(b).select("station", "measurement", "year", "max_frequency", "error")


# ---------------------------------------------------------------------------------------------
# Long form and station summaries.

def series_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.series_to_long(series(spark, data_dir))


def station_observed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.station_observed_days(ser.series_gaps(weather_rows(spark, data_dir)))


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    means = ser.station_means(series(spark, data_dir))
    info = stations(spark, data_dir).select("station", "name", "region", "latitude", "longitude")
    return means.join(info, "station", "left").select(
        "station", "measurement", "n_years", "n_values", "mean_value", "name", "region", "latitude",
        "longitude")


def station_mean_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    means = ser.station_means(series(spark, data_dir)).where(F.col("mean_value").isNotNull())
    return ser.min_max_scale(means, "mean_value", "measurement").select(
        "station", "measurement", "mean_value", "scaled")


def station_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations at the bounding box of the network, in one aggregate (ties: smallest id).

    Each coordinate is taken over the stations where it is known, so a station missing one
    coordinate still competes on the other.
    """
    st = stations(spark, data_dir)
    parts = []
    for name, col, largest in (("min_latitude", "latitude", False), ("max_latitude", "latitude", True),
                               ("min_longitude", "longitude", False), ("max_longitude", "longitude", True)):
        key = -F.col(col) if largest else F.col(col)
        candidate = F.struct(key.alias("k"), F.col("station").alias("s"), F.col(col).alias("v"))
        parts.append(F.min(F.when(F.col(col).isNotNull(), candidate)).alias(name))
    agg = st.agg(*parts)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("extreme"), F.col(n)["s"].alias("station"),
                                        F.col(n)["v"].alias("value"))
                               for n in ("min_latitude", "max_latitude", "min_longitude", "max_longitude")]))
    return agg.select(rows.alias("r")).select("r.extreme", "r.station", "r.value").where(F.col("station").isNotNull())


STATION_EXTREMES_SQL = """
WITH lat AS (SELECT station, latitude AS v FROM stations WHERE latitude IS NOT NULL),
lon AS (SELECT station, longitude AS v FROM stations WHERE longitude IS NOT NULL)
SELECT * FROM (SELECT 'min_latitude' AS extreme, station, v AS value FROM lat ORDER BY v, station LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'max_latitude', station, v FROM lat ORDER BY v DESC, station LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'min_longitude', station, v FROM lon ORDER BY v, station LIMIT 1)
UNION ALL SELECT * FROM (SELECT 'max_longitude', station, v FROM lon ORDER BY v DESC, station LIMIT 1)
"""


def region_measurement_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    st = stations(spark, data_dir).select("station", "region")
    usable, _ = ser.split_packed(weather_rows(spark, data_dir))
    counts = usable.select(*ser.SERIES_KEYS).distinct().join(st, "station").groupBy("region", "measurement").agg(
        F.count(F.lit(1)).alias("n_series"), F.count_distinct("station").alias("n_stations"))
    grid = st.select("region").distinct().select(
        "region", F.explode(F.array(*[F.lit(m) for m in ser.MEASUREMENTS])).alias("measurement"))
    return grid.join(counts, ["region", "measurement"], "left").select(
        "region", "measurement", F.coalesce("n_series", F.lit(0)).cast("bigint").alias("n_series"),
        F.coalesce("n_stations", F.lit(0)).cast("bigint").alias("n_stations"))


REGION_MEASUREMENT_GRID_SQL = """
WITH s AS (SELECT DISTINCT station, measurement, year FROM weather_series
           WHERE vector IS NOT NULL AND octet_length(vector) = 730),
r AS (SELECT DISTINCT region FROM stations),
m AS (SELECT unnest(['TMAX', 'TMIN', 'TOBS', 'PRCP', 'SNOW', 'SNWD']) AS measurement),
c AS (SELECT st.region, s.measurement, count(*) AS n_series, count(DISTINCT s.station) AS n_stations
      FROM s JOIN stations st ON s.station = st.station GROUP BY st.region, s.measurement)
SELECT r.region, m.measurement, coalesce(c.n_series, 0) AS n_series, coalesce(c.n_stations, 0) AS n_stations
FROM r CROSS JOIN m LEFT JOIN c ON c.region = r.region AND c.measurement = m.measurement
"""


def region_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly temperatures and rain per region in everyday units, for comparison with climate charts."""
    rows = weather_rows(spark, data_dir).where(F.col("measurement").isin("TMAX", "TMIN", "PRCP"))
    packed = ser.base_series(ser.chosen_rows(rows)).select("station", "measurement", "vector")
    return ser.monthly_climate(packed.join(stations(spark, data_dir).select("station", "region"), "station"))


REGION_MONTHLY_CLIMATE_SQL = SERIES_VALUES_SQL + """
, x AS (SELECT st.region, s.measurement, unnest(s.vals) AS value,
               month(DATE '2001-01-01' + unnest(range(365))::INTEGER) AS month
        FROM s JOIN stations st ON s.station = st.station
        WHERE s.n_missing <= 50 AND s.measurement IN ('TMAX', 'TMIN', 'PRCP'))
SELECT region, CAST(month AS INTEGER) AS month,
       avg(value) FILTER (measurement = 'TMAX') / 10 AS tmax_c, avg(value) FILTER (measurement = 'TMIN') / 10 AS tmin_c,
       avg(value) FILTER (measurement = 'PRCP') / 10 * day(last_day(make_date(2001, CAST(month AS INTEGER), 1))) AS prcp_mm
FROM x WHERE value IS NOT NULL GROUP BY region, month
"""


def region_climate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend per decade of each region and measurement, undisturbed by stations that come and go."""
    return ser.climate_trend(ser.base_series(series(spark, data_dir)), stations(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Panels.

def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """(region, measurement, station, year, x = coeff_1) over stations listed with a region."""
    rows = _decomposed(spark, data_dir).select("station", "measurement", "year", F.col("coeff_1").alias("x"))
    return rows.join(stations(spark, data_dir).select("station", "region"), "station")


def variance_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dep.variance_attribution(panel(spark, data_dir)).select(
        "region", "measurement", "n_cells", "rms_raw", "rms_no_station", "rms_no_year", "frac_station",
        "frac_year")


def daily_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether daily values vary more between stations or between days."""
    return dep.daily_variance(kept_series(spark, data_dir, None))


def alternating_demean(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    return dep.alternating_demean(panel(spark, data_dir), rounds)


def station_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, measurement and year, a map from each of the region's panel stations to its
    value that year (null when absent)."""
    p = panel(spark, data_dir).where(F.col("x").isNotNull())
    keys = ["region", "measurement"]
    members = p.select(*keys, "station").distinct()
    years = p.select(*keys, "year").distinct()
    cells = years.join(members, keys).join(p.select(*keys, "station", "year", "x"), keys + ["station", "year"], "left")
    return cells.groupBy(*keys, "year").agg(
        F.map_from_entries(F.collect_list(F.struct("station", "x"))).alias("cells"))


# ---------------------------------------------------------------------------------------------
# Station pairs, on snow depth.

def kept_series(spark: SparkSession, data_dir: str, measurement: str | None = "SNWD") -> DataFrame:
    """The series of one or all measurements that the decomposition keeps (at most 50 gaps, res_mean < 1),
    with region."""
    b = base(spark, data_dir)
    if measurement is not None:
        b = b.where(F.col("measurement") == measurement)
    kept = dec.decompose(b, _basis(b)) \
        .where(F.col("res_mean") < 1).select("station", "measurement", "year", "vals")
    return kept.join(stations(spark, data_dir).select("station", "region"), "station")


def pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return dep.pair_cooccurrence(kept_series(spark, data_dir)).select(
        "region", "station_a", "station_b", "m", "n1", "n2", "l")


def _pair_dependence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    kept = write_table(kept_series(spark, data_dir), output_path(spark, "snow_series_kept", out_dir))
    cooc = dep.pair_cooccurrence(kept)
    return dep.pair_dependence(cooc, kept.select("region", "station").distinct())


def pair_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pair_dependence(spark, data_dir)


def _rain_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Day counts and scores of the station pairs, by rain days; the scores with the diagonal."""
    kept = write_table(kept_series(spark, data_dir, "PRCP"), output_path(spark, "rain_series_kept", out_dir))
    counts = write_table(dep.pair_cooccurrence(kept), output_path(spark, "rain_pair_counts", out_dir))
    return counts, dep.pair_dependence(counts, kept.select("region", "station").distinct())


def rain_component_map(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which stations share their rain days: loadings on the top four components, with the places to map.

    Also writes each region's scores as matrices, with the stations in the order of each component.
    """
    scores = write_table(_rain_scores(spark, data_dir, out_dir)[1], output_path(spark, "rain_scores", out_dir))
    placed = write_table(dep.component_positions(dep.dependence_components(scores, 4)),
                         output_path(spark, "rain_components", out_dir))
    write_table(dep.ordered_matrices(scores, placed), output_path(spark, "rain_matrices", out_dir), ["region", "k"])
    info = stations(spark, data_dir).select("station", "name", "latitude", "longitude", "elevation")
    return placed.join(info, "station", "left").select("region", "k", "station", "share", "loading", "position",
                                                       "name", "latitude", "longitude", "elevation")


def rain_pair_dependence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How surprising the shared rain days of every pair of stations of a region are, with the day
    counts that the score comes from; pairs without a shared day have zero counts."""
    pair = ["region", "station_a", "station_b"]
    counts, scores = _rain_scores(spark, data_dir, out_dir)
    scores = scores.where(F.col("station_a") < F.col("station_b"))
    days = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n1", "n2", "l")]
    return scores.join(counts.select(*pair, "n1", "n2", "l"), pair, "left").select(*pair, "m", *days, "log_prob_per_day")


def rain_dependence_by_distance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Do stations that lie close together, or at similar heights, share more rain days?"""
    _, scores = _rain_scores(spark, data_dir, out_dir)
    return dep.dependence_by_distance(scores.where(F.col("station_a") < F.col("station_b")), stations(spark, data_dir))


def dependence_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return dep.dependence_components(_pair_dependence(spark, data_dir))


def reorder_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dep.reorder_matrix(_pair_dependence(spark, data_dir))


def pair_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dep.pair_score_histogram(_pair_dependence(spark, data_dir))
