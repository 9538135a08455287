"""Post analytics: tokens per post, token reach over authors, and relative popularity per group.

The popularity job never gathers one group's tokens into one list. It reduces to distinct
(author, token) pairs with map-side partial aggregation, looks up each author's group, counts
authors per (group, token), and derives the overall count per token by summing the at most eight
group counts. Only the small per-(group, token) table is ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import post_tokens, resolve_html_entities
from tessera.operators.relational import attach_totals, lookup_with_default, share_of_total, top_k, top_k_per_group

UNKNOWN_GROUP = 7


def clean_post_entities(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``clean_text``: the post text with its HTML character entities resolved."""
    return posts.withColumn("clean_text", resolve_html_entities(F.col(text_col)))


def tokenize_posts(posts: DataFrame, text_col: str = "clean_text") -> DataFrame:
    """One row per token: post_id, user_id, pos (0-based), token."""
    return posts.select("post_id", "user_id",
                        F.posexplode(post_tokens(F.col(text_col))).alias("pos", "token"))


def author_groups_of(df: DataFrame, groups: DataFrame, user_col: str = "user_id",
                     default: int = UNKNOWN_GROUP) -> DataFrame:
    """Add ``group_id`` from a unique lookup; authors missing there get ``default``."""
    return lookup_with_default(df, groups.select(F.col("user_id").alias(user_col), "group_id"),
                               user_col, "group_id", default)


def author_tokens(tokens: DataFrame) -> DataFrame:
    """Distinct (user_id, token) pairs."""
    return tokens.select("user_id", "token").distinct()


def author_token_sets(tokens: DataFrame) -> DataFrame:
    """Per author, the sorted array of distinct tokens they used."""
    return (author_tokens(tokens).groupBy("user_id")
            .agg(F.sort_array(F.collect_list("token")).alias("tokens")))


def token_reach(tokens: DataFrame) -> DataFrame:
    """Per token, the number of distinct authors who used it."""
    return author_tokens(tokens).groupBy("token").agg(F.count(F.lit(1)).alias("n_users"))


def popular_tokens(reach: DataFrame, min_users: int = 100, k: int = 20) -> DataFrame:
    """The k most widely used tokens among those with at least ``min_users`` authors."""
    popular = reach.where(F.col("n_users") >= min_users)
    n_popular = popular.agg(F.count(F.lit(1)).alias("n_popular"))
    ranked = top_k(popular, k, [F.col("n_users").desc(), F.col("token").asc()])
    return attach_totals(ranked, n_popular).select("rank", "token", "n_users", "n_popular")


def group_token_popularity(tokens: DataFrame, groups: DataFrame, min_users: int = 100,
                           k: int = 10) -> DataFrame:
    """Per group, the k popular tokens with the highest log2(group authors / all authors).

    A token is popular with at least ``min_users`` distinct authors overall. A group has a row for
    a token only when one of its authors used it. Ties are broken by token.
    """
    pairs = author_groups_of(author_tokens(tokens), groups)
    per_group = pairs.groupBy("token", "group_id").agg(F.count(F.lit(1)).alias("n_group_users"))
    # Each author has exactly one group, so the group counts of a token add up to its reach.
    n_users = F.sum("n_group_users").over(Window.partitionBy("token"))
    scored = (per_group.withColumn("n_users", n_users)
              .where(F.col("n_users") >= min_users)
              .withColumn("score", F.log2(F.col("n_group_users") / F.col("n_users"))))
    ranked = top_k_per_group(scored, k, [F.col("score").desc(), F.col("token").asc()], "group_id")
    return ranked.select(F.col("group_id").cast("int"), F.col("rank").cast("int"), "token",
                         F.col("n_group_users").cast("bigint"), F.col("n_users").cast("bigint"),
                         "score")


def posts_per_group(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Number of posts per author group; authors absent from the lookup are in the unknown group.

    Posts (one row per post id) are first counted per author with a map-side partial aggregate,
    so a prolific author reaches the lookup join as a single row and cannot skew it.
    """
    per_author = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    with_group = author_groups_of(per_author, groups)
    return (with_group.groupBy("group_id").agg(F.sum("n").alias("n_posts"))
            .select(F.col("group_id").cast("int"), F.col("n_posts").cast("bigint")))


def ungrouped_author_posts(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Posts whose author has no entry in the group lookup.

    The lookup is checked once per distinct author (a small anti join), and the posts are then
    kept by a semi join on those authors; a prolific author is a skewed key only in that last
    join, where adaptive execution splits its partition.
    """
    authors = posts.select("user_id").distinct()
    missing = authors.join(groups.select("user_id"), "user_id", "left_anti")
    return posts.select("post_id", "user_id").join(missing, "user_id", "left_semi")


def group_repost_matrix(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Reposts from each author group to each, and their share of all reposts by the first group.

    ``posts`` has ``user_id`` and ``original_author``, null where a post is no repost. Both ends are
    looked up in the same table, cut down to the authors that occur: with most of a large lookup left
    out, it is often small enough to be sent to all tasks. Reposts are counted per pair of authors
    before the first lookup and per group and original author before the second.
    """
    pairs = (posts.where(F.col("original_author").isNotNull()).groupBy("user_id", "original_author")
             .agg(F.count(F.lit(1)).alias("n")))
    ends = pairs.select(F.explode(F.array("user_id", "original_author")).alias("user_id")).distinct()
    used = groups.select("user_id", "group_id").join(ends, "user_id", "left_semi")
    by_group = author_groups_of(pairs, used).groupBy("group_id", "original_author").agg(F.sum("n").alias("n"))
    originals = used.select(F.col("user_id").alias("original_author"), F.col("group_id").alias("original_group_id"))
    cells = (lookup_with_default(by_group, originals, "original_author", "original_group_id", UNKNOWN_GROUP)
             .groupBy("group_id", "original_group_id").agg(F.sum("n").alias("n_reposts")))
    return share_of_total(cells, "n_reposts", group="group_id").select(
        F.col("group_id").cast("int"), F.col("original_group_id").cast("int"), "n_reposts", "share")
