"""Post-feed jobs: ingest, author counts, entity cleaning, tokens, reach and group popularity.

Each job takes a session and the folder holding the input tables, and returns its result as a
DataFrame. Jobs that persist results write them under the session's checkpoint folder (or
``out_dir``) and return the table read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import author_groups as by_words
from tessera.operators import social
from tessera.operators.relational import uniform
from tessera.session import output_path, write_table
from tessera.sources.feed import POST_COLUMNS, classify_lines, ingest_posts, split_classified, valid_post_lines
from tessera.sources.files import manifest_filter
from tessera.sources.tables import read_table

FEED_COLUMNS = ["src_file", "line_no", "received_at", "raw"]


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines").select(*FEED_COLUMNS)


def author_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "author_groups").select("user_id", "group_id")


def posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns (default: all) of the valid posts, one per post id (not persisted)."""
    return ingest_posts(feed_lines(spark, data_dir), columns or POST_COLUMNS)


def posts_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the feed, write rejected lines with their reason, write and return the posts table."""
    classified = _classified(spark, data_dir)
    try:
        valid, rejected = split_classified(classified)
        write_table(rejected, output_path(spark, "feed_quarantine", out_dir))
        return write_table(valid, output_path(spark, "posts", out_dir))
    finally:
        classified.unpersist()


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines with their parsed fields and rejection reason, persisted so that the posts and
    the quarantine come from one parse (a lost block is recomputed from the scan)."""
    return classify_lines(feed_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)


def feed_manifest_lines(spark: SparkSession, data_dir: str,
                        manifest: DataFrame | None = None) -> DataFrame:
    """Every feed row of the capture files named in a manifest; by default one day of capture."""
    lines = read_table(spark, data_dir, "feed_lines").select("src_file", "line_no", "raw")
    if manifest is None:
        manifest = (lines.select("src_file").where(F.col("src_file").startswith("feed/2026-02-14/"))
                    .distinct())
    return manifest_filter(lines, manifest)


FEED_MANIFEST_LINES_SQL = """
SELECT src_file, line_no, raw FROM feed_lines
WHERE src_file IN (SELECT src_file FROM feed_lines WHERE starts_with(src_file, 'feed/2026-02-14/'))
"""


# The post rule in DuckDB's JSON functions: one JSON object, no recipient key, keys user and text
# present, id_str, user.id_str and text JSON strings; one row per post id from its earliest line.
VALID_POSTS_SQL = """
WITH l AS (SELECT src_file, line_no, received_at, try(json(raw)) AS j FROM feed_lines),
v AS (SELECT src_file, line_no, received_at,
             json_extract_string(j, '$.id_str') AS post_id,
             json_extract_string(j, '$.user.id_str') AS user_id
      FROM l
      WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
        AND NOT json_exists(j, '$.recipient')
        AND json_exists(j, '$.user') AND json_exists(j, '$.text')
        AND coalesce(json_type(j, '$.id_str') = 'VARCHAR', false)
        AND coalesce(json_type(j, '$.user.id_str') = 'VARCHAR', false)
        AND coalesce(json_type(j, '$.text') = 'VARCHAR', false)),
p AS (SELECT post_id, arg_min(user_id, (received_at, src_file, line_no)) AS user_id FROM v GROUP BY post_id)
"""

DISTINCT_AUTHORS_SQL = VALID_POSTS_SQL + """
SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_posts FROM p
"""

POSTS_PER_GROUP_SQL = VALID_POSTS_SQL + """
SELECT CAST(coalesce(g.group_id, 7) AS INTEGER) AS group_id, count(*) AS n_posts
FROM p LEFT JOIN author_groups g ON p.user_id = g.user_id
GROUP BY 1
"""

UNGROUPED_AUTHOR_POSTS_SQL = VALID_POSTS_SQL + """
SELECT post_id, user_id FROM p
WHERE NOT EXISTS (SELECT 1 FROM author_groups g WHERE g.user_id = p.user_id)
"""


def distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    per_author = posts(spark, data_dir, "post_id", "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_author.agg(F.count(F.lit(1)).alias("n_users"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_posts"))


def distinct_authors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct authors; it reads every valid line, re-deliveries too,
    because a sketch is insensitive to repeats, so no de-duplication shuffle is needed."""
    lines = valid_post_lines(feed_lines(spark, data_dir))
    return lines.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("n_users_approx"))


def posts_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.posts_per_group(posts(spark, data_dir, "post_id", "user_id"), author_groups(spark, data_dir))


def ungrouped_author_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.ungrouped_author_posts(posts(spark, data_dir, "post_id", "user_id"), author_groups(spark, data_dir))


def group_repost_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which author groups spread whose posts."""
    return social.group_repost_matrix(posts(spark, data_dir, "post_id", "user_id", "original_author"), author_groups(spark, data_dir))


GROUP_REPOST_MATRIX_SQL = VALID_POSTS_SQL.replace(
    "AS user_id\n      FROM l", "AS user_id, j\n      FROM l").replace(
    "AS user_id FROM v", "AS user_id, arg_min(j, (received_at, src_file, line_no)) AS j FROM v") + """
, r AS (SELECT user_id, json_extract_string(j, '$.retweeted_status.user.id_str') AS original_author FROM p
        WHERE json_type(j, '$.retweeted_status') = 'OBJECT' AND json_type(j, '$.retweeted_status.user.id_str') = 'VARCHAR'),
c AS (SELECT CAST(coalesce(a.group_id, 7) AS INTEGER) AS group_id, CAST(coalesce(b.group_id, 7) AS INTEGER) AS original_group_id,
             count(*) AS n_reposts
      FROM r LEFT JOIN author_groups a ON a.user_id = r.user_id LEFT JOIN author_groups b ON b.user_id = r.original_author
      GROUP BY 1, 2)
SELECT *, n_reposts / sum(n_reposts) OVER (PARTITION BY group_id) AS share FROM c
"""


def author_group_prediction(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = 255) -> DataFrame:
    """The group of every author as their words suggest it.

    Authors missing from the group lookup are ``new``; the listed ones are split at random into those
    learnt from and those that show how well it works.
    """
    cleaned = write_table(posts(spark, data_dir, "post_id", "user_id", "text"), output_path(spark, "author_posts"))
    listed = cleaned.select("user_id").distinct().join(author_groups(spark, data_dir), "user_id", "left")
    split = F.when(F.col("group_id").isNull(), "new").when(uniform(F.col("user_id"), seed) < test_fraction, "test").otherwise("train")
    authors = write_table(listed.withColumn("split", split), output_path(spark, "split_authors"))
    features = write_table(by_words.author_features(social.tokenize_posts(social.clean_post_entities(cleaned))),
                           output_path(spark, "author_features"))
    return by_words.predict_groups(authors, features).select("user_id", "split", F.col("group_id").cast("int"), "predicted")


def clean_post_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.clean_post_entities(posts(spark, data_dir, "post_id", "text")).select("post_id", "clean_text")


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = social.clean_post_entities(posts(spark, data_dir, "post_id", "user_id", "text"))
    return social.tokenize_posts(cleaned)


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_tokens(spark, data_dir).select("post_id", "user_id", F.col("pos").cast("int"), "token")


def author_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.author_token_sets(post_tokens(spark, data_dir))


def token_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return social.token_reach(post_tokens(spark, data_dir))


def popular_tokens(spark: SparkSession, data_dir: str, min_users: int = 100, k: int = 20) -> DataFrame:
    reach = social.token_reach(post_tokens(spark, data_dir))
    return social.popular_tokens(reach, min_users, k).select(
        F.col("rank").cast("int"), "token", "n_users", "n_popular")


def group_token_popularity(spark: SparkSession, data_dir: str, min_users: int = 100, k: int = 10,
                           out_dir: str | None = None) -> DataFrame:
    """The flagship job: validate and quarantine the feed, tokenise, score tokens per group."""
    classified = _classified(spark, data_dir)
    try:
        valid, rejected = split_classified(classified)
        write_table(rejected, output_path(spark, "feed_quarantine", out_dir))
        cleaned = social.clean_post_entities(valid.select("post_id", "user_id", "text"))
        tokens = social.tokenize_posts(cleaned)
        result = social.group_token_popularity(tokens, author_groups(spark, data_dir), min_users, k)
        return write_table(result, output_path(spark, "group_token_popularity", out_dir))
    finally:
        classified.unpersist()
