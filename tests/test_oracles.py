"""Jobs whose result SQL can state, checked against DuckDB at two scales and on odd rows."""

import pytest

from tessera.plans import catalog
from tests.oracle import assert_same, duckdb_for


@pytest.fixture(scope="module", params=["odd", "sf0.01", "sf0.001"])
def folder(request, odd, sf001, sf0001):
    return {"odd": odd, "sf0.01": sf001, "sf0.001": sf0001}[request.param]


def test_common_makes_and_city_counts(spark, odd):
    con = duckdb_for(odd)
    makes = spark.read.parquet(f"{odd}/car_makes.parquet")
    assert_same(catalog.common_make_countries(makes), con, catalog.COMMON_MAKE_COUNTRIES_SQL)
    cities = spark.read.parquet(f"{odd}/cities.parquet")
    assert_same(catalog.name_match_count(cities), con, catalog.CITY_NAME_MATCH_COUNT_SQL)
