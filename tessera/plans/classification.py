"""Terrain-cover and collision-event classification jobs: parse, split, train, sweep, score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import classification as clf
from tessera.operators.relational import row_number_of_scan
from tessera.session import output_path, write_table
from tessera.sources.delimited import COVER_LAYOUT, PARTICLE_LAYOUT, LabeledLayout, parse_labeled
from tessera.sources.files import table_from_rows
from tessera.sources.tables import read_table

SPLIT_SEED = 255
TEST_FRACTION = 0.3
COVER_POSITIVE_CLASS = 2.0


def _labeled(spark: SparkSession, data_dir: str, table: str, layout: LabeledLayout,
             quarantine: bool = False, out_dir: str | None = None) -> DataFrame:
    lines = read_table(spark, data_dir, table).select("line", row_number_of_scan().alias("row"))
    parsed = parse_labeled(lines, layout)
    if quarantine:
        write_table(parsed.where(F.col("reason").isNotNull()).select("line", "reason"),
                    output_path(spark, f"{table}_quarantine", out_dir))
    return parsed.where(F.col("reason").isNull()).select("label", "features", "row")


def cover_labeled_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _labeled(spark, data_dir, "cover_lines", COVER_LAYOUT, True, out_dir).drop("row")


def particle_labeled_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _labeled(spark, data_dir, "particle_lines", PARTICLE_LAYOUT, True, out_dir).drop("row")


def cover_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover rows with target 1.0 for class 2 and 0.0 for the other classes."""
    return clf.binarize(_labeled(spark, data_dir, "cover_lines", COVER_LAYOUT), COVER_POSITIVE_CLASS)


def particle_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labeled(spark, data_dir, "particle_lines", PARTICLE_LAYOUT).withColumn("target", F.col("label"))


def cover_binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return cover_targets(spark, data_dir).select("target", "features")


def cover_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labeled(spark, data_dir, "cover_lines", COVER_LAYOUT).withColumn("label", F.col("label").cast("int"))
    return clf.class_distribution(rows).select("label", "n", "pct", F.col("rank").cast("int"))


# Cover types by label.
COVER_NAMES = {1: "Spruce/Fir", 2: "Lodgepole Pine", 3: "Ponderosa Pine", 4: "Cottonwood/Willow", 5: "Aspen",
               6: "Douglas-fir", 7: "Krummholz"}


def cover_classes_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the terrain each cover type holds, by name, largest first."""
    names = table_from_rows(spark, list(COVER_NAMES.items()), "label int, name string")
    return cover_class_distribution(spark, data_dir).join(F.broadcast(names), "label") \
        .select("label", "name", "n", "pct", "rank")


COVER_CLASS_DISTRIBUTION_SQL = r"""
WITH f AS (SELECT string_split(line, ',') AS f FROM cover_lines),
v AS (SELECT CAST(f[55] AS INTEGER) AS label FROM f
      WHERE len(f) = 55
        AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+')
                                                 AND TRY_CAST(x AS BIGINT) IS NOT NULL))),
c AS (SELECT label, count(*) AS n FROM v GROUP BY label)
SELECT label, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank
FROM c
"""


def particle_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal (1) and background (0) events with their count, percentage and rank: the share of
    the larger class is the accuracy of always predicting it, the bar a classifier must beat."""
    rows = _labeled(spark, data_dir, "particle_lines", PARTICLE_LAYOUT).withColumn(
        "label", F.col("label").cast("int"))
    return clf.class_distribution(rows).select("label", "n", "pct", F.col("rank").cast("int"))


PARTICLE_CLASS_DISTRIBUTION_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM particle_lines),
v AS (SELECT CAST(TRY_CAST(f[1] AS DOUBLE) AS INTEGER) AS label FROM f
      WHERE len(f) = 29 AND list_bool_and(list_transform(
          f, lambda x: regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')))),
c AS (SELECT label, count(*) AS n FROM v GROUP BY label)
SELECT label, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank
FROM c
"""


def cover_majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cover_targets(spark, data_dir)
    multi = clf.majority_error(rows, "label").select(F.lit("multiclass").alias("task"), "*")
    binary = clf.majority_error(rows, "target").select(F.lit("binary").alias("task"), "*")
    return multi.unionByName(binary)


def _split(rows: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    return clf.materialize(clf.random_split(rows, TEST_FRACTION, SPLIT_SEED, "row").drop("row"), name, out_dir)


def cover_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _split(cover_targets(spark, data_dir), "cover_split", out_dir)


def particle_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _split(particle_targets(spark, data_dir), "particle_split", out_dir)


def cover_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cover_split(spark, data_dir).select("split", "label", "features")


def _boosted_sweep(split: DataFrame, depths: Sequence[int], rounds: int, rate: float) -> DataFrame:
    return clf.depth_sweep(split, lambda d: clf.boosted_trees(d, rounds, rate), depths, "boosted")


def _forest_sweep(split: DataFrame, depths: Sequence[int], trees: int) -> DataFrame:
    return clf.depth_sweep(split, lambda d: clf.random_forest(d, trees), depths, "forest")


def cover_boosted_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _boosted_sweep(cover_split(spark, data_dir), (1, 3, 6, 10), rounds=10, rate=0.15)


def cover_forest_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forest_sweep(cover_split(spark, data_dir), (1, 3, 6, 10, 15, 20), trees=10)


def particle_boosted_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _boosted_sweep(particle_split(spark, data_dir), (1, 3, 6, 10), rounds=10, rate=0.15)


def particle_forest_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forest_sweep(particle_split(spark, data_dir), (1, 3, 6, 10), trees=15)


def cover_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cover types a seven-class forest takes for which, on the test rows: one row for each pair."""
    split = clf.with_vector(cover_split(spark, data_dir)).select("split", "label", "fvec")
    model = clf.random_forest(15, 17, "label").fit(split.where(F.col("split") == "train"))
    found = (model.transform(split.where(F.col("split") == "test"))
             .groupBy(F.col("label").cast("int"), F.col("prediction").cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("found")))
    pairs = [(a, name, b, other) for a, name in COVER_NAMES.items() for b, other in COVER_NAMES.items()]
    grid = table_from_rows(spark, pairs, "label int, name string, predicted int, predicted_name string")
    cells = grid.join(found, ["label", "predicted"], "left").withColumn("n", F.coalesce("found", F.lit(0)).cast("bigint"))
    share = F.try_divide("n", F.sum("n").over(Window.partitionBy("label")))
    return cells.select("label", "name", "predicted", "predicted_name", "n", share.alias("share"))


def _fit_full(split: DataFrame, rounds: int, rate: float, depth: int, name: str,
              out_dir: str | None) -> tuple[DataFrame, str]:
    """Fit one boosted model on the train rows, save it, and report errors on both splits."""
    spark = split.sparkSession
    data = clf.with_vector(split)
    model = clf.boosted_trees(depth, rounds, rate).fit(data.where(F.col("split") == "train"))
    model_path = output_path(spark, f"{name}_model", out_dir)
    model.write().overwrite().save(model_path)
    errors = clf.error_by_split(model.transform(data)).select(
        F.lit("boosted").alias("model"), F.lit(depth).cast("int").alias("depth"), "split", "error")
    return write_table(errors, output_path(spark, f"{name}_errors", out_dir)), model_path


def cover_boosted_full(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    split = cover_split(spark, data_dir, out_dir)
    return _fit_full(split, 13, 0.27, 10, "cover_boosted", out_dir)[0]


def particle_boosted_full(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    split = particle_split(spark, data_dir, out_dir)
    return _fit_full(split, 10, 0.35, 10, "particle_boosted", out_dir)[0]


def cover_score_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the final cover model, load it back, and score the test rows of its split."""
    split = cover_split(spark, data_dir, out_dir)
    _, model_path = _fit_full(split, 13, 0.27, 10, "cover_boosted", out_dir)
    model = GBTClassificationModel.load(model_path)
    test = clf.with_vector(split.where(F.col("split") == "test"))
    return model.transform(test).select("target", "prediction", "features")
