"""Telling an author's group from the words they use."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 17


def author_features(tokens: DataFrame) -> DataFrame:
    """Which tokens each author used, as a sparse vector in ``features``.

    Tokens are hashed before they are gathered, so that the row of an author who writes without end
    still holds no more than ``BUCKETS`` numbers.
    """
    bucket = F.pmod(F.xxhash64("token"), F.lit(BUCKETS)).cast("string")
    used = (tokens.select("user_id", bucket.alias("bucket")).distinct()
            .groupBy("user_id").agg(F.collect_list("bucket").alias("buckets")))
    hashed = HashingTF(inputCol="buckets", outputCol="features", numFeatures=2 * BUCKETS, binary=True)
    return hashed.transform(used).select("user_id", "features")


def predict_groups(authors: DataFrame, features: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Add ``predicted``, the most likely group of every author by naive Bayes on their tokens.

    ``authors`` has ``user_id``, ``group_id`` and ``split``; only rows of the split ``train`` are learnt
    from. An author without tokens gets the most common group of these (ties: the smaller). Without
    authors to learn from, all predictions are null.
    """
    train = authors.where(F.col("split") == "train")
    known = {r.group_id: r["count"] for r in train.groupBy("group_id").count().collect()}
    if not known:
        return authors.withColumn("predicted", F.lit(None).cast("int"))
    # Classes are numbered without gaps, so a group that no training author has is never predicted.
    groups = F.array(*[F.lit(g).cast("int") for g in sorted(known)])
    most_common = F.lit(min(known, key=lambda g: (-known[g], g))).cast("int")
    examples = train.join(features, "user_id").select(
        (F.array_position(groups, F.col("group_id").cast("int")) - 1).cast("double").alias("class"), "features")
    if len(known) == 1 or examples.isEmpty():
        return authors.withColumn("predicted", most_common)
    model = NaiveBayes(labelCol="class", smoothing=smoothing).fit(examples)
    predicted = model.transform(features).select("user_id", F.get(groups, F.col("prediction").cast("int")).alias("predicted"))
    return authors.join(predicted, "user_id", "left").withColumn("predicted", F.coalesce("predicted", most_common))
