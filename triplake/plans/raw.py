"""Checks and typed reads over raw monthly CSV lines.

All functions take a lines frame ``(source_file, line_number, line)``; see
``triplake.sources.rawcsv`` for the parsing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.schemas import RAW_HEADERS, raw_declared_type
from triplake.session import fresh_dir, stored
from triplake.sources import rawcsv
from triplake.sources.tables import read_table


def raw_file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header against the expected column list of its service."""
    service, year, month = rawcsv.file_period("source_file")
    header_line = rawcsv.strip_line("line")
    names = F.split(header_line, ",", -1)
    expected = F.create_map(
        *[x for svc, cols in RAW_HEADERS.items() for x in (F.lit(svc), F.array(*[F.lit(c) for c in cols]))]
    )
    exp = F.element_at(expected, service)
    return lines.where(F.col("line_number") == 1).select(
        "source_file",
        service.alias("service_type"),
        year.alias("year"),
        month.alias("month"),
        F.size(names).alias("header_columns"),
        F.coalesce(F.array_sort(names) == F.array_sort(exp), F.lit(False)).alias("same_names"),
        F.coalesce(names == exp, F.lit(False)).alias("same_order"),
    )


def raw_line_validation(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Every non-empty data line with whether it is accepted and, if not, the
    first failing check.

    With ``quarantine_path`` the rejected lines are written there with their
    file, line number, reason and text; the checked lines are stored
    first so that the quarantine and the result share one parse.
    """
    checked = rawcsv.validated(lines)
    if quarantine_path:
        checked = stored(checked.select("source_file", "line_number", "accepted", "reason", "line"))
        write_quarantine(checked, quarantine_path)
    return checked.select("source_file", "line_number", "accepted", "reason")


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Rejected lines of a checked frame, kept with file, line, reason and text."""
    checked.where(~F.col("accepted")).select("source_file", "line_number", "reason", "line").write.mode(
        "overwrite"
    ).parquet(path)


def quarantine(lines: DataFrame) -> DataFrame:
    """Rejected data lines with their file, line number, reason and text."""
    return rawcsv.validated(lines).where(~F.col("accepted")).select(
        "source_file", "line_number", "reason", "line"
    )


def parse_trip_timestamps(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Pickup and dropoff of every data line with the header's field count,
    parsed as zone-less timestamps, with malformed values flagged.

    With ``strict`` the job fails on the first malformed value and names its
    file and line; the check runs inside the same scan (``raise_error``).
    """
    df = rawcsv.with_header(lines)
    df = df.where(F.coalesce(F.size("fields") == F.size("header"), F.lit(False)))

    def field(kind: str):
        tpep = rawcsv.field_value(f"tpep_{kind}_datetime")
        lpep = rawcsv.field_value(f"lpep_{kind}_datetime")
        return F.coalesce(tpep, lpep)

    # Texts first, then their values, then the checks: each is worked out once, in small generated code.
    kinds, place = ("pickup", "dropoff"), ("source_file", "line_number")
    df = df.select(*place, *(field(kind).alias(f"{kind}_text") for kind in kinds))
    df = df.select("*", *(rawcsv.parse_timestamp_text(F.col(f"{kind}_text")).alias(kind) for kind in kinds))
    pickup_text, dropoff_text, pickup, dropoff = (F.col(c) for c in ("pickup_text", "dropoff_text", *kinds))
    malformed = (pickup_text.isNotNull() & pickup.isNull()) | (dropoff_text.isNotNull() & dropoff.isNull())
    malformed = F.coalesce(malformed, F.lit(False))
    if strict:
        # In the timestamps themselves, so that no choice of columns drops the check.
        failure = F.raise_error(
            F.concat(F.lit("malformed timestamp in "), F.col("source_file"), F.lit(" line "), F.col("line_number").cast("string"))
        )
        pickup, dropoff = (F.when(malformed, failure.cast("timestamp_ntz")).otherwise(x) for x in (pickup, dropoff))
        malformed = F.when(malformed, failure.cast("boolean")).otherwise(F.lit(False))
    return df.select(
        "source_file",
        "line_number",
        pickup.alias("pickup_datetime"),
        dropoff.alias("dropoff_datetime"),
        malformed.alias("malformed"),
    )


def declared_schema_read(lines: DataFrame, service: str = "yellow", quarantine_path: str | None = None) -> DataFrame:
    """Accepted lines of one service's files bound to its declared typed
    schema by header name, with ``source_file`` and ``line_number``.

    With ``quarantine_path`` the rejected lines are set aside there (file,
    line number, reason, text) from the same stored parse.
    """
    svc, _, _ = rawcsv.file_period("source_file")
    checked = rawcsv.validated(lines.where(svc == service))
    columns, place = RAW_HEADERS[service], ["source_file", "line_number"]
    typed = rawcsv.bind_declared(checked, columns, {c: raw_declared_type(c) for c in columns}, [*place, "accepted", "reason", "line"])
    if quarantine_path:
        typed = stored(typed)
        write_quarantine(typed, quarantine_path)
    return typed.where("accepted").select(*columns, *place)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_csv_lines")


def raw_file_headers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every raw file in the lines table."""
    return raw_file_headers(_lines(spark, tables_dir))


def raw_line_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every raw data line, rejected lines quarantined."""
    return raw_line_validation(_lines(spark, tables_dir), fresh_dir(spark, "raw_line_quarantine"))


def parse_trip_timestamps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff of every well-formed raw line, malformed values flagged."""
    return parse_trip_timestamps(_lines(spark, tables_dir))


def csv_declared_schema_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow raw lines bound to the declared schema, rejected lines set aside."""
    return declared_schema_read(_lines(spark, tables_dir), "yellow", fresh_dir(spark, "declared_read_quarantine"))


def _expected_list_sql(service: str) -> str:
    return "[" + ", ".join(f"'{c}'" for c in RAW_HEADERS[service]) + "]"


RAW_FILE_HEADERS_SQL = f"""
WITH h AS (
  SELECT source_file,
         regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([A-Za-z]+)_tripdata_(\\d{{4}})[-_](\\d{{2}})', 1) AS service_type,
         CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([A-Za-z]+)_tripdata_(\\d{{4}})[-_](\\d{{2}})', 2) AS INTEGER) AS year,
         CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([A-Za-z]+)_tripdata_(\\d{{4}})[-_](\\d{{2}})', 3) AS INTEGER) AS month,
         string_split(regexp_replace(line, '\\r$', ''), ',') AS names
  FROM raw_csv_lines WHERE line_number = 1),
e AS (
  SELECT *, CASE service_type WHEN 'yellow' THEN {_expected_list_sql("yellow")}
                              WHEN 'green' THEN {_expected_list_sql("green")} END AS expected
  FROM h)
SELECT source_file, service_type, year, month, CAST(len(names) AS INTEGER) AS header_columns,
       COALESCE(list_sort(names) = list_sort(expected), false) AS same_names,
       COALESCE(names = expected, false) AS same_order
FROM e
"""
