"""Ingest of the captured post feed: validate raw JSON lines, quarantine the rest, one row per post.

A line is a valid post when its raw text is one JSON object that has the keys ``user`` and
``text``, has no ``recipient`` key (even one holding null), and whose ``id_str``, ``user.id_str``
and ``text`` are JSON strings (a number, boolean, array or object there does not qualify).

Each line is parsed once into Spark's variant type (``try_parse_json``), and every check reads the
parsed value: a key holding JSON null is present while an absent key is SQL NULL, and
``schema_of_variant`` gives a field's exact JSON type. A line that is not JSON, or an object with a
repeated key (unless ``spark.sql.variant.allowDuplicateKeys`` is set, which keeps the last value),
is rejected as ``not_json_object``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = "$[0]"  # a line is parsed as the first element of an array

# The narrow schema of the fields a post job reads: column, JSON path and Spark type. Nothing
# else of a line is extracted, and no schema is inferred from the data.
POST_FIELDS = [
    ("id_str", f"{LINE}.id_str", "string"),
    ("user_id", f"{LINE}.user.id_str", "string"),
    ("text", f"{LINE}.text", "string"),
    ("created_at", f"{LINE}.created_at", "string"),
]

POST_COLUMNS = ["post_id", "user_id", "text", "created_at", "received_at", "src_file", "line_no",
                "is_repost"]

QUARANTINE_COLUMNS = ["src_file", "line_no", "received_at", "raw", "reason"]

# Post time stamps look like "Sun Feb 01 00:25:46 +0000 2026"; the weekday is checked by pattern
# and the rest parsed, since weekday names cannot be parsed by Spark's datetime patterns.
_CREATED_PATTERN = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"


def parse_created_at(col: Column) -> Column:
    """Read 'Www Mmm dd HH:MM:SS +0000 yyyy' as a UTC instant; null when it does not parse."""
    rest = F.substring(col, 5, 1 << 20)
    parsed = F.try_to_timestamp(rest, F.lit("MMM dd HH:mm:ss xx yyyy"))
    return F.when(col.rlike(_CREATED_PATTERN), parsed)


def _field(v: Column, path: str) -> Column:
    """The variant at ``path``: SQL NULL when the key is absent, a variant null for JSON null."""
    return F.variant_get(v, path, "variant")


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(F.schema_of_variant(_field(v, path)) == "STRING", F.lit(False))


def _original_author(v: Column) -> Column:
    """The author of the post that this one repeats, where it is an object that names one."""
    path = f"{LINE}.retweeted_status.user.id_str"
    return F.when(_is_string(v, path), F.try_variant_get(v, path, "string"))


def _hashtags(v: Column) -> Column:
    """The texts of the post's own hashtags, as they are written; without null and empty ones."""
    tags = F.try_variant_get(v, f"{LINE}.entities.hashtags", "array<variant>")
    texts = F.transform(tags, lambda t: F.when(_is_string(t, "$.text"), F.try_variant_get(t, "$.text", "string")))
    return F.filter(texts, lambda t: t != "")


# Fields that only some jobs need; a job that names them as columns has them read.
OPTIONAL_FIELDS = {"original_author": _original_author, "hashtags": _hashtags}


def classify_lines(lines: DataFrame, raw_col: str = "raw", optional: Sequence[str] = ()) -> DataFrame:
    """Add ``_p`` (the post fields) and a ``reason`` column, null for valid posts.

    Sets ``spark.sql.variant.allowDuplicateKeys`` in the session, which the rule for repeated keys needs.
    """
    # The parse runs inside a one-row generator, so each line is parsed exactly once: predicates
    # on the parsed value cannot be pushed below it and re-evaluated per condition.
    # The line is parsed as the first of two array elements: text after a complete object, which the
    # parser would pass over, then breaks the array or adds to it. The second element is a hash of the
    # line, which the line itself can't hold. Of repeated keys the last one counts.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(raw_col).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col(raw_col), F.lit(',"'), mark, F.lit('"]')))

    def line_value(w: Column) -> Column:
        whole = F.try_variant_get(w, "$[1]", "string") == mark
        return F.struct(F.when(whole, w).alias("_v"))

    # That is checked in there too, or each condition would check it again. The line stays in its
    # array, since taking it out would build all of its value anew.
    parsed = lines.select("*", F.inline(F.transform(F.array(wrapped), line_value)))
    v = F.col("_v")
    is_object = F.try_variant_get(v, LINE, "struct<>").isNotNull()
    is_post = _field(v, f"{LINE}.recipient").isNull()
    for path in ("id_str", "user.id_str", "text"):
        is_post = is_post & _is_string(v, f"{LINE}.{path}")
    reason = (
        F.when(is_post, F.lit(None))  # most lines, which then need no further checks
        .when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json_object"))
        .when(_field(v, f"{LINE}.recipient").isNotNull(), F.lit("direct_message"))
        .when(_field(v, f"{LINE}.user").isNull() | _field(v, f"{LINE}.text").isNull(), F.lit("not_a_post"))
        .when(~_is_string(v, f"{LINE}.id_str"), F.lit("missing_post_id"))
        .when(~_is_string(v, f"{LINE}.user.id_str"), F.lit("missing_user"))
        .when(~_is_string(v, f"{LINE}.text"), F.lit("missing_text"))
    )
    post = F.struct(
        *[F.try_variant_get(v, path, type_name).alias(name) for name, path, type_name in POST_FIELDS],
        F.try_variant_get(v, f"{LINE}.retweeted_status", "struct<>").isNotNull().alias("is_repost"),
        *[OPTIONAL_FIELDS[name](v).alias(name) for name in optional],
    )
    return parsed.withColumns({"_p": post, "reason": reason}).drop("_v")


def _post_fields(classified: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    p = F.col("_p")
    return classified.select(
        p["id_str"].alias("post_id"),
        p["user_id"].alias("user_id"),
        p["text"].alias("text"),
        parse_created_at(p["created_at"]).alias("created_at"),
        F.col("received_at"),
        F.col("src_file"),
        F.col("line_no"),
        p["is_repost"].alias("is_repost"),
        *[p[name].alias(name) for name in optional],
    )


def valid_post_lines(lines: DataFrame, optional: Sequence[str] = ()) -> DataFrame:
    """Every valid post line, re-deliveries included, with the post columns."""
    classified = classify_lines(lines, optional=optional)
    return _post_fields(classified.where(F.col("reason").isNull()), optional)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not valid posts, once per (src_file, line_no), with the reason."""
    classified = classify_lines(lines).where(F.col("reason").isNotNull())
    return classified.select(*QUARANTINE_COLUMNS).dropDuplicates(["src_file", "line_no"])


def dedupe_posts(post_lines: DataFrame, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """One row per post_id: the earliest-arriving line, then smallest src_file, then line_no.

    An aggregate over the near-unique post id, with map-side partial aggregation; the skewed author
    column plays no part in the shuffle key. Only the named columns are shuffled with the three that
    give the order, so a job that counts posts moves no text.
    """
    order = ["received_at", "src_file", "line_no"]
    payload = [c for c in ("user_id", "text", "created_at", "is_repost", *OPTIONAL_FIELDS) if c in columns]
    first = F.min(F.struct(*order, *payload)).alias("m")
    return post_lines.groupBy("post_id").agg(first).select(
        *[F.col(c if c == "post_id" else f"m.{c}") for c in columns])


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(posts, rejected lines) from lines already passed through :func:`classify_lines`.

    Callers that write both outputs persist the classified lines once, so each line is parsed in
    a single pass."""
    good = dedupe_posts(_post_fields(classified.where(F.col("reason").isNull())))
    bad = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS) \
        .dropDuplicates(["src_file", "line_no"])
    return good, bad


def ingest_posts(lines: DataFrame, columns: Sequence[str] = POST_COLUMNS) -> DataFrame:
    """The clean posts table, or the named columns of it: one row per valid post id."""
    return dedupe_posts(valid_post_lines(lines, [c for c in columns if c in OPTIONAL_FIELDS]), columns)
