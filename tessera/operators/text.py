"""Corpus operators over a table of lines ``(doc, line_no, line)``: words, counts and n-grams.

N-grams never cross lines. Counting is an ``explode`` followed by a grouped count, which Spark
plans as a partial (map-side) aggregate, a shuffle on the word, and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import (
    ngrams,
    normalized_words,
    space_words,
    split_on_space,
    strip_punctuation,
)
from tessera.operators.relational import top_k, top_k_per_group


def word_occurrences(lines: DataFrame, keys: Sequence[str], line_col: str = "line",
                     words: Column | None = None) -> DataFrame:
    """One row per word occurrence: the keys, ``pos`` (1-based among the line's words), ``word``."""
    words = space_words(F.col(line_col)) if words is None else words
    return lines.select(*keys, F.posexplode(words).alias("pos", "word")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def count_words(words: DataFrame, word_col: str = "word", name: str = "n") -> DataFrame:
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias(name))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Words split on single spaces (empty pieces dropped), case and punctuation kept, counted."""
    return count_words(lines.select(F.explode(space_words(F.col(line_col))).alias("word")))


def word_count_normalized(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lower-cased maximal runs of Unicode letters, digits and '_', counted."""
    return count_words(lines.select(F.explode(normalized_words(F.col(line_col))).alias("word")))


def vocabulary_stats(counts: DataFrame) -> DataFrame:
    """Distinct words, total occurrences and mean occurrences per word."""
    return counts.agg(F.count(F.lit(1)).alias("n_distinct"),
                      F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total")) \
        .withColumn("mean_occurrences", F.try_divide(F.col("n_total").cast("double"),
                                                     F.col("n_distinct")))


def normalized_space_words(col: Column) -> Column:
    """Words after punctuation and case are stripped: the non-empty pieces between spaces."""
    return space_words(strip_punctuation(col))


def ngram_counts(lines: DataFrame, k: int, line_col: str = "line") -> DataFrame:
    """Count every run of k consecutive normalised words within a line."""
    grams = ngrams(normalized_space_words(F.col(line_col)), k)
    return lines.select(F.explode(grams).alias("ngram")).groupBy("ngram") \
        .agg(F.count(F.lit(1)).alias("n"))


def top_ngrams(lines: DataFrame, ks: Sequence[int] = (1, 2, 3), n: int = 10,
               line_col: str = "line") -> DataFrame:
    """The n most frequent n-grams for each k, by count descending and then text."""
    words = lines.select(normalized_space_words(F.col(line_col)).alias("w"))
    grams = words.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), ngrams(F.col("w"), k).alias("g")) for k in ks])).alias("x"))
    counted = (grams.select(F.col("x.k").alias("k"), F.explode("x.g").alias("ngram"))
               .groupBy("k", "ngram").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k_per_group(counted, n, [F.col("n").desc(), F.col("ngram").asc()], "k")
    return ranked.select(F.col("k").cast("int"), F.col("rank").cast("int"), "ngram", "n")


def line_words(lines: DataFrame, keys: Sequence[str], line_col: str = "line") -> DataFrame:
    """The line split on each single space, empty pieces kept."""
    return lines.select(*keys, split_on_space(F.col(line_col)).alias("words"))


def normalize_lines(lines: DataFrame, keys: Sequence[str], line_col: str = "line") -> DataFrame:
    return lines.select(*keys, strip_punctuation(F.col(line_col)).alias("clean"))


def long_words(occurrences: DataFrame, min_length: int = 4) -> DataFrame:
    """Word occurrences of at least ``min_length`` code points."""
    return occurrences.where(F.length("word") >= min_length)


def word_extremes(occurrences: DataFrame, group: str) -> DataFrame:
    """Per group the shortest word (ties: smallest) and the longest word (ties: largest)."""
    key = F.struct(F.length("word").alias("len"), F.col("word").alias("w"))
    return occurrences.groupBy(group).agg(F.min(key)["w"].alias("shortest"),
                                          F.max(key)["w"].alias("longest"))


def full_text(lines: DataFrame, group: str, order: str = "line_no", line_col: str = "line",
              sep: str = " ") -> DataFrame:
    """Per group, the lines joined in ``order`` with ``sep``."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(line_col).alias("l"))))
    return lines.groupBy(group).agg(F.array_join(F.transform(ordered, lambda x: x["l"]), sep)
                                    .alias("text"))


def first_rows(lines: DataFrame, group: str, order: str, n: int) -> DataFrame:
    """The n rows of each group with the smallest ``order``."""
    return top_k_per_group(lines, n, [F.col(order).asc()], group, "_rank").drop("_rank")


def top_words(counts: DataFrame, k: int) -> DataFrame:
    return top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])
