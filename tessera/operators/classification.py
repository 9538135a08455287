"""Labelled examples, repeatable splits, tree-ensemble training and error rates with ``pyspark.ml``.

Features travel as ``array<double>`` and become ML vectors only at the model boundary, via the
JVM-side ``array_to_vector``. A split is drawn once from a seeded generator and written out, so
every model of a sweep trains on the same rows, and a lost executor recomputes nothing random.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import rank_rows, uniform
from tessera.session import output_path, write_table


def binarize(df: DataFrame, positive_class: float, label_col: str = "label",
             target_col: str = "target") -> DataFrame:
    """One chosen class against the rest, as 1.0 / 0.0."""
    return df.withColumn(target_col, (F.col(label_col) == positive_class).cast("double"))


def class_distribution(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows and percentage per label, ranked by count (ties: smaller label)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    with_pct = counts.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy()))
    return rank_rows(with_pct, [F.col("n").desc(), F.col(label_col).asc()])


def majority_error(df: DataFrame, target_col: str) -> DataFrame:
    """The most frequent target (ties: smaller) and the error of always predicting it."""
    dist = class_distribution(df, target_col)
    return dist.where(F.col("rank") == 1).select(
        F.col(target_col).cast("double").alias("majority"), (1.0 - F.col("pct") / 100.0).alias("error"))


def random_split(df: DataFrame, test_fraction: float, seed: int, row_col: str,
                 split_col: str = "split") -> DataFrame:
    """Each row goes to 'test' with probability ``test_fraction``, decided by its number and ``seed``."""
    return df.withColumn(split_col, F.when(uniform(F.col(row_col), seed) < test_fraction, "test").otherwise("train"))


def materialize(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write a table once and read it back, so that every later use sees the same rows."""
    return write_table(df, output_path(df.sparkSession, name, out_dir))


def with_vector(df: DataFrame, features_col: str = "features", vector_col: str = "fvec") -> DataFrame:
    return df.withColumn(vector_col, array_to_vector(F.col(features_col)))


def boosted_trees(depth: int, rounds: int, rate: float, target_col: str = "target",
                  seed: int = 255) -> GBTClassifier:
    """Gradient-boosted trees for binary log loss."""
    return GBTClassifier(featuresCol="fvec", labelCol=target_col, maxDepth=depth, maxIter=rounds,
                         stepSize=rate, lossType="logistic", maxBins=32, seed=seed)


def random_forest(depth: int, trees: int, target_col: str = "target", seed: int = 255) -> RandomForestClassifier:
    """A forest with Gini impurity, 32 bins and square-root feature subsets."""
    return RandomForestClassifier(featuresCol="fvec", labelCol=target_col, maxDepth=depth,
                                  numTrees=trees, impurity="gini", maxBins=32,
                                  featureSubsetStrategy="sqrt", seed=seed)


def error_by_split(scored: DataFrame, target_col: str = "target", split_col: str = "split") -> DataFrame:
    """Share of rows per split whose prediction differs from the target."""
    wrong = (F.col("prediction") != F.col(target_col)).cast("double")
    return scored.groupBy(split_col).agg(F.avg(wrong).alias("error"))


def depth_sweep(split: DataFrame, make_model, depths: Sequence[int], model_name: str,
                target_col: str = "target") -> DataFrame:
    """Train one model per depth on the 'train' rows and report train and test error.

    The split table is cached for the sweep and released afterwards; the loop is over a handful
    of depths, and each fit is a distributed job.
    """
    data = with_vector(split).select("fvec", target_col, "split").cache()
    try:
        train = data.where(F.col("split") == "train")
        rows = []
        for depth in depths:
            model = make_model(depth).fit(train)
            errors = error_by_split(model.transform(data), target_col)
            rows.append(errors.select(F.lit(model_name).alias("model"),
                                      F.lit(depth).cast("int").alias("depth"),
                                      "split", "error"))
        result = rows[0]
        for r in rows[1:]:
            result = result.unionByName(r)
        # The sweep result is small; bring it into a table before the cache is released.
        return materialize(result, f"{model_name}_sweep")
    finally:
        data.unpersist()
