"""Book-corpus jobs: word and n-gram counts, line transforms, and words shared with the post feed.

The SQL constants state the same results for DuckDB over the raw tables and are used as
independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import normalized_words
from tessera.operators import text
from tessera.plans.social import posts
from tessera.session import output_path, write_table
from tessera.sources.tables import read_table

KEYS = ["book_id", "line_no"]


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines").select("book_id", "line_no", "line")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count(book_lines(spark, data_dir))


WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM book_lines)
WHERE word <> ''
GROUP BY word
"""


def word_count_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_count_normalized(book_lines(spark, data_dir))


WORD_COUNT_NORMALIZED_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(line), '[\p{L}\p{N}_]+')) AS word FROM book_lines)
GROUP BY word
"""


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.vocabulary_stats(text.word_count(book_lines(spark, data_dir)))


VOCABULARY_STATS_SQL = """
WITH w AS (SELECT unnest(string_split(line, ' ')) AS word FROM book_lines)
SELECT count(DISTINCT word) AS n_distinct, count(*) AS n_total,
       CASE WHEN count(DISTINCT word) = 0 THEN NULL
            ELSE count(*) / count(DISTINCT word) END AS mean_occurrences
FROM w WHERE word <> ''
"""


def ngram_counts(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    return text.ngram_counts(book_lines(spark, data_dir), k)


_NORMALIZED_WORDS = """
list_filter(string_split(lower(regexp_replace(line, '[^A-Za-z0-9 ]', ' ', 'g')), ' '), lambda x: x <> '')
"""

NGRAM_COUNTS_SQL = f"""
WITH w AS (SELECT {_NORMALIZED_WORDS} AS w FROM book_lines),
g AS (SELECT unnest(list_transform(range(1, len(w) - 2 + 2), lambda i: array_to_string(w[i:i + 1], ' ')))
        AS ngram FROM w)
SELECT ngram, count(*) AS n FROM g GROUP BY ngram
"""


def top_ngrams(spark: SparkSession, data_dir: str, n: int = 10,
               out_dir: str | None = None) -> DataFrame:
    """The word-count job end to end: read lines, count 1-, 2- and 3-grams, write the top n."""
    result = text.top_ngrams(book_lines(spark, data_dir), (1, 2, 3), n)
    return write_table(result, output_path(spark, "book_top_ngrams", out_dir)) \
        .select("k", "rank", "ngram", "n")


TOP_NGRAMS_SQL = f"""
WITH w AS (SELECT {_NORMALIZED_WORDS} AS w FROM book_lines),
g AS (
  SELECT k, unnest(list_transform(range(1, len(w) - k + 2), lambda i: array_to_string(w[i:i + k - 1], ' ')))
    AS ngram
  FROM w, (VALUES (1), (2), (3)) t(k)),
c AS (SELECT k, ngram, count(*) AS n FROM g GROUP BY k, ngram),
r AS (SELECT k, row_number() OVER (PARTITION BY k ORDER BY n DESC, ngram) AS rank, ngram, n FROM c)
SELECT CAST(k AS INTEGER) AS k, CAST(rank AS INTEGER) AS rank, ngram, n FROM r WHERE rank <= 10
"""


def lines_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.normalize_lines(book_lines(spark, data_dir), KEYS)


LINES_NORMALIZED_SQL = """
SELECT book_id, line_no, lower(regexp_replace(line, '[^A-Za-z0-9 ]', ' ', 'g')) AS clean FROM book_lines
"""


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.line_words(book_lines(spark, data_dir), KEYS)


LINE_WORDS_SQL = """
SELECT book_id, line_no, string_split(line, ' ') AS words FROM book_lines
"""


def word_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_occurrences(book_lines(spark, data_dir), KEYS)


WORD_POSITIONS_SQL = """
WITH w AS (SELECT book_id, line_no, list_filter(string_split(line, ' '), lambda x: x <> '') AS w FROM book_lines)
SELECT book_id, line_no, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word FROM w
"""


def long_words(spark: SparkSession, data_dir: str, min_length: int = 4) -> DataFrame:
    return text.long_words(text.word_occurrences(book_lines(spark, data_dir), KEYS), min_length)


LONG_WORDS_SQL = f"""
SELECT * FROM ({WORD_POSITIONS_SQL}) WHERE length(word) >= 4
"""


def word_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.word_extremes(text.word_occurrences(book_lines(spark, data_dir), KEYS), "book_id")


WORD_EXTREMES_SQL = """
WITH w AS (SELECT book_id, unnest(string_split(line, ' ')) AS word FROM book_lines)
SELECT book_id,
       arg_min(word, (length(word), word)) AS shortest,
       arg_max(word, (length(word), word)) AS longest
FROM w WHERE word <> '' GROUP BY book_id
"""


def full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.full_text(book_lines(spark, data_dir), "book_id")


FULL_TEXT_SQL = """
SELECT book_id, string_agg(line, ' ' ORDER BY line_no) AS text FROM book_lines GROUP BY book_id
"""


def first_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return text.first_rows(book_lines(spark, data_dir), "book_id", "line_no", n)


FIRST_LINES_SQL = """
SELECT book_id, line_no, line FROM book_lines
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY line_no) <= 5
"""


def _book_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_lines(spark, data_dir).select(
        "book_id", "line_no", F.explode(normalized_words(F.col("line"))).alias("word"))


def _post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts(spark, data_dir).select(F.explode(normalized_words(F.col("text"))).alias("word"))


def shared_book_post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct words found both in the books and in valid posts (distinct sides, then a semi join)."""
    book = _book_words(spark, data_dir).select("word").distinct()
    post = _post_words(spark, data_dir).distinct()
    return book.join(post, "word", "left_semi")


def book_words_not_in_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book word occurrences whose word never occurs in a post, repeats kept (an anti join)."""
    post = _post_words(spark, data_dir).distinct()
    return _book_words(spark, data_dir).join(post, "word", "left_anti") \
        .select("book_id", "line_no", "word")


def combined_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per word in books and posts: one pooled aggregate over a tagged union."""
    book = _book_words(spark, data_dir).select("word", F.lit(1).alias("b"), F.lit(0).alias("p"))
    post = _post_words(spark, data_dir).select("word", F.lit(0).alias("b"), F.lit(1).alias("p"))
    return (book.unionByName(post).groupBy("word")
            .agg(F.sum("b").cast("bigint").alias("n_books"), F.sum("p").cast("bigint").alias("n_posts"))
            .withColumn("n", F.col("n_books") + F.col("n_posts")))
