"""What jobs move and keep: lean shuffles, micro-batches that return, and removable tables."""

import os
from datetime import datetime

import pytest

from tessera.plans import social, weather
from tessera.session import output_path, remove_written, write_table


def exchanged(df) -> str:
    """Output columns of every shuffle of a plan."""
    plan = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    blocks = [b for b in plan.split("\n\n") if ") Exchange" in b]
    assert blocks
    return "\n".join(blocks)


@pytest.mark.parametrize("job", [social.distinct_authors, social.posts_per_group, social.ungrouped_author_posts])
def test_author_counts_shuffle_no_text(spark, sf001, job):
    # The partial minimum carries the order columns and the author only.
    df = job(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "min(struct(received_at" in plan and "text, " not in plan.split("min(struct(received_at")[1].split(")")[0]


def test_series_are_chosen_packed(spark, sf001):
    assert "vals" not in exchanged(weather.series(spark, sf001))
    assert "vector" not in exchanged(weather.gap_distribution(spark, sf001))


def test_remove_written_leaves_the_callers_tables(spark, tmp_path):
    own, given = output_path(spark, "numbers"), output_path(spark, "numbers", str(tmp_path))
    write_table(spark.range(3), own)
    write_table(spark.range(3), given)
    assert remove_written(spark) >= 1
    assert not os.path.exists(own) and spark.read.parquet(given).count() == 3
    assert remove_written(spark) == 0
