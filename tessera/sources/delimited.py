"""Parsers for comma-separated text lines held in a table column: a declared field list, typed
columns, and a ``reason`` for every rejected line so that jobs can quarantine it.

Lines are split with ``split`` (no quoting) and fields converted with ``try_cast``, so a malformed
line yields a reason instead of failing the job, and all work stays in JVM expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_carriage_return(col: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(col, r"\r\z", "")


def fields_of(col: Column, sep: str = ",") -> Column:
    return F.split(col, sep, -1)


def parse_integer(text: Column, type_name: str = "bigint") -> Column:
    """Base-10 integer text with an optional sign and no spaces; null otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_double(text: Column) -> Column:
    """Decimal text (optional sign, digits with an optional point, optional exponent) read exactly
    as a double; 'nan' in any case reads as NaN; anything else, including forms the plain cast
    would accept such as padded text, 'Infinity' or a 'd' suffix, reads as null."""
    return (F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
            .when(F.lower(text) == "nan", F.lit(float("nan"))))


# ---------------------------------------------------------------------------------------------
# Network connection records: 42 fields, duration first, connection type last.

CONN_FIELDS = 42


def parse_connections(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``record`` (line without the trailing CR), ``duration``, ``conn_type`` and ``reason``."""
    record = strip_carriage_return(F.col(line_col))
    out = lines.withColumn("record", record).withColumn("_f", fields_of(F.col("record")))
    f = F.col("_f")
    duration = parse_integer(F.get(f, 0))
    reason = (F.when(F.size(f) != CONN_FIELDS, F.lit("field_count"))
              .when(duration.isNull(), F.lit("bad_duration")))
    return (out.withColumns({"duration": duration, "conn_type": F.get(f, CONN_FIELDS - 1),
                             "reason": reason}).drop("_f"))


def valid_connections(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_connections(lines, line_col).where(F.col("reason").isNull()) \
        .select("record", "duration", "conn_type")


def keyed_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every non-empty line as (key = last field, fields = all fields), cut-off lines included."""
    record = strip_carriage_return(F.col(line_col))
    fields = fields_of(record)
    return lines.where(record != "").select(F.element_at(fields, -1).alias("key"),
                                            fields.alias("fields"))


# ---------------------------------------------------------------------------------------------
# Numeric feature lines for classification.

@dataclass(frozen=True)
class LabeledLayout:
    """Where the label sits in a numeric CSV line, how many fields the line has and what labels there are."""
    n_fields: int
    label_first: bool
    integer_fields: bool
    labels: tuple[int, ...]


COVER_LAYOUT = LabeledLayout(n_fields=55, label_first=False, integer_fields=True, labels=(1, 2, 3, 4, 5, 6, 7))
PARTICLE_LAYOUT = LabeledLayout(n_fields=29, label_first=True, integer_fields=False, labels=(0, 1))


def parse_labeled(lines: DataFrame, layout: LabeledLayout, line_col: str = "line") -> DataFrame:
    """Add ``label`` (double), ``features`` (array<double>) and ``reason``; keeps other columns."""
    f = fields_of(F.col(line_col))
    if layout.integer_fields:
        values = F.transform(f, lambda x: parse_integer(x).cast("double"))
    else:
        values = F.transform(f, lambda x: parse_double(x))
    out = lines.withColumn("_v", F.when(F.size(f) == layout.n_fields, values))
    v = F.col("_v")
    all_parsed = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x))
    if layout.label_first:
        label, features = F.get(v, 0), F.slice(v, 2, layout.n_fields - 1)
    else:
        label, features = F.get(v, layout.n_fields - 1), F.slice(v, 1, layout.n_fields - 1)
    reason = (F.when(v.isNull(), F.lit("field_count"))
              .when(~all_parsed, F.lit("bad_number"))
              .when(~label.isin(*map(float, layout.labels)), F.lit("bad_label")))
    return out.withColumns({"label": label, "features": features, "reason": reason}).drop("_v")


# ---------------------------------------------------------------------------------------------
# Wide acoustic records: a declared field list of 318 fields.

FLAG_NAMES = ["tpws1", "md1", "fd1", "tpws2", "md2", "fd2", "tpws3", "md3", "fd3"]

# (name, kind, number of fields) in line order.
ACOUSTIC_FIELDS = [
    ("time", "timestamp", 1),
    ("species", "string", 1),
    ("site", "string", 1),
    ("rec_no", "string", 1),
    ("bout_i", "int", 1),
    ("peak2peak", "double", 1),
    ("msn", "double_array", 202),
    ("msp", "double_array", 101),
] + [(name, "flag", 1) for name in FLAG_NAMES]

ACOUSTIC_WIDTH = sum(n for _, _, n in ACOUSTIC_FIELDS)

_TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}\z"


def _nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def parse_fields(lines: DataFrame, field_list, line_col: str = "line") -> DataFrame:
    """Typed columns from a declared field list, plus ``reason`` (null when every field parsed)."""
    width = sum(n for _, _, n in field_list)
    f = fields_of(F.col(line_col))
    out = lines.withColumn("_f", f)
    f = F.col("_f")
    columns, checks = {}, []
    start = 1
    for name, kind, n in field_list:
        text = F.get(f, start - 1)
        if kind == "timestamp":
            parsed = F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))
            columns[name] = parsed
            checks.append(parsed.isNotNull())
        elif kind == "string":
            columns[name] = text
        elif kind == "int":
            parsed = parse_integer(text, "int")
            columns[name] = parsed
            checks.append(parsed.isNotNull())
        elif kind == "double":
            parsed = parse_double(text)
            columns[name] = _nan_to_null(parsed)
            checks.append(parsed.isNotNull())
        elif kind == "double_array":
            parsed = F.transform(F.slice(f, start, n), parse_double)
            columns[name] = F.transform(parsed, _nan_to_null)
            checks.append(F.forall(parsed, lambda x: x.isNotNull()))
        elif kind == "flag":
            columns[name] = text == "1"
            checks.append(text.isin("0", "1"))
        start += n
    ok = F.lit(True)
    for c in checks:
        ok = ok & F.coalesce(c, F.lit(False))
    reason = (F.when(F.size(f) != width, F.lit("field_count"))
              .when(~ok, F.lit("bad_value")))
    return out.withColumns({**columns, "reason": reason}).drop("_f")


def parse_acoustic(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return parse_fields(lines, ACOUSTIC_FIELDS, line_col)


ACOUSTIC_COLUMNS = [name for name, _, _ in ACOUSTIC_FIELDS]
