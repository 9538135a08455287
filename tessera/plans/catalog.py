"""Lookup-table jobs: car makes per country (JSON lines and SQL over a view) and city names
(header CSV)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.files import scan_csv_header, scan_json
from tessera.sources.tables import read_table

MAKE_SCHEMA = StructType([StructField(name, StringType()) for name in
                          ["make_country", "make_display", "make_id", "make_is_common"]])


def read_makes_json(spark: SparkSession, path: str) -> DataFrame:
    """Car makes stored as JSON lines with four string fields."""
    return scan_json(spark, path, MAKE_SCHEMA)


def common_make_countries(makes: DataFrame, more_than: int = 1) -> DataFrame:
    """Countries with more than ``more_than`` common makes; a null country is its own group."""
    return (makes.where(F.col("make_is_common") == "1").groupBy("make_country")
            .agg(F.count(F.lit(1)).alias("n_makes")).where(F.col("n_makes") > more_than))


COMMON_MAKE_COUNTRIES_SQL = """
SELECT make_country, count(*) AS n_makes FROM car_makes WHERE make_is_common = '1'
GROUP BY make_country HAVING count(*) > 1
"""

# One SQL statement over a registered view. count(make_country) counts non-null values, so the
# null country counts 0.
TOP_MAKE_COUNTRIES_STATEMENT = """
SELECT CAST(row_number() OVER (ORDER BY count(make_country) DESC, make_country ASC NULLS LAST) AS INT)
         AS rank,
       make_country, count(make_country) AS n_makes
FROM {view}
GROUP BY make_country
ORDER BY n_makes DESC, make_country ASC NULLS LAST
LIMIT :n
"""


def top_make_countries_sql(spark: SparkSession, makes: DataFrame, n: int = 5,
                           view: str = "car_makes") -> DataFrame:
    """The n countries with the most makes, answered by one parameterised SQL statement."""
    makes.createOrReplaceTempView(view)
    return spark.sql(TOP_MAKE_COUNTRIES_STATEMENT.format(view=view), args={"n": n})


def top_make_countries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return top_make_countries_sql(spark, read_table(spark, data_dir, "car_makes"), n)


TOP_MAKE_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(make_country) DESC, make_country ASC NULLS LAST) AS INTEGER)
         AS rank, make_country, count(make_country) AS n_makes
FROM car_makes GROUP BY make_country
ORDER BY n_makes DESC, make_country ASC NULLS LAST LIMIT 5
"""


def read_cities_csv(spark: SparkSession, path: str) -> DataFrame:
    """Cities as header CSV, every column a string."""
    return scan_csv_header(spark, path)


def name_match_count(cities: DataFrame, needle: str = "city") -> DataFrame:
    """Rows whose name contains ``needle`` in any case (a substring, not a whole word)."""
    return cities.where(F.lower(F.col("name")).contains(needle.lower())) \
        .agg(F.count(F.lit(1)).alias("n_cities"))


CITY_NAME_MATCH_COUNT_SQL = """
SELECT count(*) AS n_cities FROM cities WHERE contains(lower(name), 'city')
"""
