"""Word jobs over the books and the post feed together, against DuckDB.

The valid post texts come from the plain-Python post rules and are loaded into DuckDB, so the
expected words of both sources use one SQL word rule and an independent post ingest. Post texts
are lower-cased in Python before loading: like Spark, Python applies the full Unicode case
mapping (capital dotted I becomes i plus a combining dot), where DuckDB's lower keeps one letter.
"""

import duckdb
import pytest

from tessera.plans import books
from tests import brute_posts
from tests.oracle import assert_same, duckdb_for

WORD = r"'[\p{L}\p{N}_]+'"
BOOK_WORDS = f"SELECT book_id, line_no, unnest(regexp_extract_all(lower(line), {WORD})) AS word FROM book_lines"
POST_WORDS = f"SELECT unnest(regexp_extract_all(text, {WORD})) AS word FROM post_texts"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, odd, sf001):
    return odd if request.param == "odd" else sf001


@pytest.fixture(scope="module")
def con(folder):
    rows = duckdb.sql(f"select src_file, line_no, received_at, raw from '{folder}/feed_lines.parquet'").fetchall()
    texts = [(text.lower(),) for _, text, _ in brute_posts.posts(rows).values()]
    c = duckdb_for(folder)
    c.execute("CREATE TABLE post_texts (text VARCHAR)")
    c.executemany("INSERT INTO post_texts VALUES (?)", texts)
    return c


def test_shared_words(spark, folder, con):
    sql = f"SELECT DISTINCT word FROM ({BOOK_WORDS}) WHERE word IN (SELECT word FROM ({POST_WORDS}))"
    assert_same(books.shared_book_post_words(spark, folder), con, sql)


def test_book_words_not_in_posts(spark, folder, con):
    sql = f"SELECT book_id, line_no, word FROM ({BOOK_WORDS}) WHERE word NOT IN (SELECT word FROM ({POST_WORDS}))"
    assert_same(books.book_words_not_in_posts(spark, folder), con, sql)


def test_combined_word_counts(spark, folder, con):
    sql = f"""
    WITH b AS (SELECT word, count(*) AS n FROM ({BOOK_WORDS}) GROUP BY word),
    p AS (SELECT word, count(*) AS n FROM ({POST_WORDS}) GROUP BY word)
    SELECT coalesce(b.word, p.word) AS word, coalesce(b.n, 0) AS n_books, coalesce(p.n, 0) AS n_posts,
           coalesce(b.n, 0) + coalesce(p.n, 0) AS n
    FROM b FULL OUTER JOIN p ON b.word = p.word
    """
    assert_same(books.combined_word_counts(spark, folder), con, sql)
