"""Raw monthly CSV files as lines: split, bind by header, validate and type.

Input is a lines frame ``(source_file, line_number, line)``: one row per
physical line, numbered from 1 within its file (``read_text_lines`` makes one
from files on disk).  Parsing runs entirely in Spark SQL:

* a trailing carriage return is dropped and empty lines are skipped;
* fields split on commas, double quotes enclose text (``""`` is a quote); a
  line whose quotes do not balance gets no field count and fails the check;
* line 1 of each file is its header and binds the fields of its data lines
  by name, so files that list columns in another order read the same;
* ``''`` and ``NA`` mean null; timestamps must be ``yyyy-MM-dd HH:mm:ss``;
  every other field except the flag must be a decimal number, whole in the
  integer columns (``1.0`` reads as 1).

The header of every file is a small table (one row per file); it is joined to
the data lines by file name with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.operators.joins import materialized_small_side
from triplake.schemas import RAW_TAXI_COLUMNS, TEXT_COLUMNS, WHOLE_NUMBER_COLUMNS, raw_declared_type

# One CSV field: a quoted text (quotes doubled inside) or a run without
# commas and quotes.  Possessive quantifiers keep the matcher linear.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
_FIELD_AFTER_COMMA = rf",({_FIELD})"

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"
NUMBER_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)$"
WHOLE_PATTERN = r"^[+-]?\d+(?:\.0*)?$"
NULL_MARKERS = ("", "NA")

REASONS = ("field_count", "timestamp", "number")


def strip_line(line: str | Column = "line") -> Column:
    """The line without a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(line: Column) -> Column:
    """Fields of a CSV line with enclosing quotes removed; null when the
    line's quotes do not balance.

    Lines without any quote, the common case, are split with a plain
    ``split`` on commas; only quoted lines go through the field pattern.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'), F.replace(F.regexp_replace(f, r'^"(.*)"$', "$1"), F.lit('""'), F.lit('"'))
        ).otherwise(f),
    )
    quoted = F.when(line.rlike(_LINE_PATTERN), unquoted)
    return F.when(~line.contains('"'), F.split(line, ",", -1)).otherwise(quoted)


def is_timestamp_column(name: Column) -> Column:
    return name.endswith("pickup_datetime") | name.endswith("dropoff_datetime")


def _is_timestamp_name(name: str) -> bool:
    return name.endswith("pickup_datetime") or name.endswith("dropoff_datetime")


def _is_null_marker(v: Column) -> Column:
    return v.isin(*NULL_MARKERS)


def parse_timestamp_text(v: Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` text; null otherwise.

    The cast alone would take other layouts too.  It applies no session time
    zone (02:30 on a daylight-saving night stays 02:30) and gives null for an
    impossible date such as February 30.
    """
    return F.when(v.rlike(TIMESTAMP_PATTERN), F.substring(v, 1, 19).try_cast("timestamp_ntz"))


def valid_timestamp_text(v: Column) -> Column:
    return parse_timestamp_text(v).isNotNull()


def headers(lines: DataFrame, columns: list[str] = RAW_TAXI_COLUMNS) -> DataFrame:
    """One row per file: its header names from line 1, the 1-based position
    of every declared column in that header (0 when absent), and whether the
    header names only declared columns.

    Positions are worked out once per file here, not once per line.
    """
    header = split_fields(strip_line("line"))
    return lines.where(F.col("line_number") == 1).select(
        "source_file",
        header.alias("header"),
        F.struct(*[F.array_position(header, F.lit(c)).cast("int").alias(c) for c in columns]).alias("pos"),
        F.coalesce(F.forall(header, lambda h: h.isin(*columns)), F.lit(False)).alias("known"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines (line 1 excluded), carriage returns dropped."""
    return (
        lines.where(F.col("line_number") > 1)
        .select("source_file", "line_number", strip_line("line").alias("line"))
        .where(F.col("line") != "")
    )


def with_header(lines: DataFrame, columns: list[str] = RAW_TAXI_COLUMNS) -> DataFrame:
    """Data lines with their file's header, column positions and split fields."""
    data = data_lines(lines).withColumn("fields", split_fields(F.col("line")))
    return data.join(materialized_small_side(headers(lines, columns)), "source_file", "left")


def _field_checks(header: Column, fields: Column) -> tuple[Column, Column]:
    """(any bad timestamp, any bad number) over the zipped header and fields:
    the general check, used for headers that name undeclared columns."""
    zipped = F.arrays_zip(header.alias("h"), fields.alias("v"))

    def bad_ts(s: Column) -> Column:
        v = s["v"]
        return is_timestamp_column(s["h"]) & ~_is_null_marker(v) & ~F.coalesce(valid_timestamp_text(v), F.lit(False))

    def bad_number(s: Column) -> Column:
        h, v = s["h"], s["v"]
        numeric = ~is_timestamp_column(h) & ~h.isin(*sorted(TEXT_COLUMNS))
        pattern_ok = F.when(h.isin(*sorted(WHOLE_NUMBER_COLUMNS)), v.rlike(WHOLE_PATTERN)).otherwise(v.rlike(NUMBER_PATTERN))
        return numeric & ~_is_null_marker(v) & ~pattern_ok

    return F.exists(zipped, bad_ts), F.exists(zipped, bad_number)


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def text_column(name: str) -> str:
    return f"_t_{name}"


def parsed_column(name: str) -> str:
    return f"_v_{name}"


def validated(lines: DataFrame, columns: list[str] = RAW_TAXI_COLUMNS) -> DataFrame:
    """Every non-empty data line with ``accepted`` and the first failing
    ``reason`` ('field_count', then 'timestamp', then 'number').

    The text of every declared column is extracted once (``_t_<name>``),
    timestamps are parsed once (``_v_<name>``), and both are checked with
    plain column expressions, which stay in generated code; ``bind_declared``
    types the same texts and reuses the parsed timestamps.  Lines of a file whose
    header names undeclared columns get the general check over all fields.
    """
    df = with_header(lines, columns)
    ts_cols = [c for c in columns if _is_timestamp_name(c)]
    num_cols = [c for c in columns if not _is_timestamp_name(c) and c not in TEXT_COLUMNS]
    texts = df.select("*", *[field_value(c).alias(text_column(c)) for c in columns])
    texts = texts.select("*", *[parse_timestamp_text(F.col(text_column(c))).alias(parsed_column(c)) for c in ts_cols])
    count_ok = F.coalesce(F.size("fields") == F.size("header"), F.lit(False))
    known_ts = _any([F.col(text_column(c)).isNotNull() & F.col(parsed_column(c)).isNull() for c in ts_cols])
    known_num = _any(
        [
            F.col(text_column(c)).isNotNull()
            & ~F.col(text_column(c)).rlike(WHOLE_PATTERN if c in WHOLE_NUMBER_COLUMNS else NUMBER_PATTERN)
            for c in num_cols
        ]
    )
    any_ts, any_num = _field_checks(F.col("header"), F.col("fields"))
    known = F.coalesce(F.col("known"), F.lit(False))
    reason = (
        F.when(~count_ok, F.lit("field_count"))
        .when(F.when(known, known_ts).otherwise(any_ts), F.lit("timestamp"))
        .when(F.when(known, known_num).otherwise(any_num), F.lit("number"))
    )
    return texts.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def without_null_markers(v: Column) -> Column:
    """Null for the null markers ('' and 'NA'), the text otherwise."""
    out = v
    for marker in NULL_MARKERS:
        out = F.nullif(out, F.lit(marker))
    return out


def field_value(name: str) -> Column:
    """Text of the field named ``name`` in the line's header; null when the
    header lacks it or the value is a null marker.  Needs ``pos`` from
    ``with_header`` (built with ``name`` among its columns)."""
    return without_null_markers(F.try_element_at(F.col("fields"), F.nullif(F.col(f"pos.{name}"), F.lit(0))))


def typed_text(v: Column, dtype) -> Column:
    """Declared-type value of a field's text (already null for null markers)."""
    simple = dtype.simpleString()
    if simple == "timestamp_ntz":
        return parse_timestamp_text(v)
    if simple == "string":
        return v
    if simple in ("int", "bigint"):
        # Validated whole numbers ("1", "1.0") are exact in a double; an
        # out-of-range value gives null instead of an error.
        return v.try_cast("double").try_cast(dtype)
    return v.try_cast(dtype)


def bind_declared(
    checked: DataFrame,
    columns: list[str] = RAW_TAXI_COLUMNS,
    types: dict | None = None,
    keep: list[str] = ("source_file", "line_number"),
) -> DataFrame:
    """Typed rows of the declared schema, bound by header name.

    Uses the field texts ``validated`` already extracted; every row of
    ``checked`` is kept, so filter on ``accepted`` first to keep only
    accepted lines.
    """
    types = types or {}

    def typed(c: str) -> Column:
        dtype = types.get(c) or raw_declared_type(c)
        if dtype.simpleString() == "timestamp_ntz" and parsed_column(c) in checked.columns:
            return F.col(parsed_column(c))
        text = F.col(text_column(c)) if text_column(c) in checked.columns else field_value(c)
        return typed_text(text, dtype)

    return checked.select(*[typed(c).alias(c) for c in columns], *keep)


def file_period(source_file: str | Column = "source_file") -> tuple[Column, Column, Column]:
    """Service, year and month named by a raw file path
    ``raw/{service}/{yyyy}/{MM}/{service}_tripdata_{yyyy}_{MM}-{nnn}.csv.gz``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    pattern = r"([A-Za-z]+)_tripdata_(\d{4})[-_](\d{2})"
    name = F.regexp_extract(c, r"([^/]*)$", 1)
    service = F.regexp_extract(name, pattern, 1)
    year = F.regexp_extract(name, pattern, 2)
    month = F.regexp_extract(name, pattern, 3)
    return (
        F.when(service != "", service),
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )
