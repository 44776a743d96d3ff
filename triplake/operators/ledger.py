"""Load bookkeeping: which periods still need loading and how each load went.

The ledger holds one row per load attempt of a period (service, year, month).
Everything here is keyed by period, so it is small next to the trip data, but
it is still computed with aggregates and anti-joins rather than on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.columns import ntz_literal
from triplake.operators.joins import bounded_broadcast
from triplake.session import path_exists

PERIOD = ["service_type", "year", "month"]
STATUS_COLUMNS = ["service_type", "year", "month", "status", "row_count", "loaded_at", "attempts"]

# Preference when two attempts of a period share a timestamp: higher wins.
STATUS_RANK = {"success": 3, "failed": 2, "skipped": 1}


def fresh_loads(ledger: DataFrame, now: dt.datetime, max_age: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Successful loads recorded in ``(now - max_age, now]``."""
    now_col = ntz_literal(now)
    since = ntz_literal(now - max_age)
    ts = F.col("loaded_at").cast("timestamp_ntz")
    return ledger.where((F.col("status") == "success") & (ts > since) & (ts <= now_col)).select(*PERIOD)


def pending_periods(
    manifest: DataFrame, ledger: DataFrame, now: dt.datetime, max_age: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Distinct manifest rows whose period has no fresh successful load.

    The freshness window plays the role of a one-day fetch cache: a period
    loaded successfully within ``max_age`` before ``now`` is skipped.
    """
    fresh = bounded_broadcast(fresh_loads(ledger, now, max_age).distinct())
    wanted = manifest.select("service_type", "year", "month", "url").distinct()
    return wanted.join(fresh, PERIOD, "left_anti")


def _rank() -> F.Column:
    rank = F.lit(0)
    for status, value in STATUS_RANK.items():
        rank = F.when(F.col("status") == status, F.lit(value)).otherwise(rank)
    return rank


def load_status(attempts: DataFrame) -> DataFrame:
    """Latest outcome per period.

    Identical attempt rows count once.  The latest attempt by ``loaded_at``
    wins; on a tie, success beats failed beats skipped.  Picked with
    ``max_by`` inside a hash aggregate, so no period's attempts are sorted or
    gathered.
    """
    distinct = attempts.select(*PERIOD, "status", "row_count", F.col("loaded_at").cast("timestamp_ntz")).distinct()
    order = F.struct(F.col("loaded_at"), _rank(), F.coalesce(F.col("row_count"), F.lit(-1)))
    latest = F.max_by(F.struct("status", "row_count", "loaded_at"), order)
    return (
        distinct.groupBy(*PERIOD)
        .agg(latest.alias("latest"), F.count(F.lit(1)).alias("attempts"))
        .select(*PERIOD, "latest.status", "latest.row_count", "latest.loaded_at", "attempts")
    )


def upsert_load_status(status: DataFrame, new_attempts: DataFrame) -> DataFrame:
    """Merge a batch of new attempts into a status table (an upsert by period).

    Periods the batch does not touch keep their row; for touched periods the
    current row competes with the new attempts under the same ordering as
    ``load_status`` and the attempt counts add up.  A new attempt identical to
    the period's current row is not counted again.
    """
    cur = status.select(*[F.col(c).alias(f"_cur_{c}") for c in STATUS_COLUMNS])
    same = F.lit(True)
    for c in PERIOD + ["status", "row_count", "loaded_at"]:
        same = same & F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
    new = (
        new_attempts.select(*PERIOD, "status", "row_count", F.col("loaded_at").cast("timestamp_ntz"))
        .distinct()
        .join(cur, same, "left_anti")
    )
    batch = load_status(new)
    touched = batch.select(*PERIOD)
    untouched = status.join(touched, PERIOD, "left_anti")
    current = status.join(touched, PERIOD, "left_semi")
    order = F.struct(F.col("loaded_at"), _rank(), F.coalesce(F.col("row_count"), F.lit(-1)))
    merged = (
        current.select(*STATUS_COLUMNS)
        .unionByName(batch.select(*STATUS_COLUMNS))
        .groupBy(*PERIOD)
        .agg(
            F.max_by(F.struct("status", "row_count", "loaded_at"), order).alias("latest"),
            F.sum("attempts").alias("attempts"),
        )
        .select(*PERIOD, "latest.status", "latest.row_count", "latest.loaded_at", "attempts")
    )
    return untouched.select(*STATUS_COLUMNS).unionByName(merged.select(*STATUS_COLUMNS))


ATTEMPT_COLUMNS = ["service_type", "year", "month", "status", "row_count", "loaded_at"]


def attempts_from_outcomes(outcomes: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Ledger attempt rows from a loader's per-period outcomes.

    ``outcomes`` has ``service_type, year, month, status`` with status
    'loaded', 'missing' or 'failed' and a ``rows_loaded`` count.  Loaded
    becomes 'success', missing becomes 'skipped' (row count 0), failed keeps
    a null row count.
    """
    status = (
        F.when(F.col("status") == "loaded", F.lit("success"))
        .when(F.col("status") == "missing", F.lit("skipped"))
        .otherwise(F.lit("failed"))
    )
    rows = F.when(F.col("status") == "loaded", F.col("rows_loaded")).when(F.col("status") == "missing", F.lit(0))
    return outcomes.select(
        "service_type",
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        status.alias("status"),
        rows.cast("bigint").alias("row_count"),
        ntz_literal(loaded_at).alias("loaded_at"),
    )


def record_attempts(spark, ledger_path: str, status_path: str, attempts: DataFrame) -> None:
    """Append attempts to the ledger and bring the status table up to date.

    The rows of the periods in ``attempts`` are worked out anew from the whole ledger,
    so an attempt that is delivered again counts once.  A status table that exists
    but cannot be read stops the job.  The new table is checkpointed before it
    replaces the one it was read from.
    """
    attempts = attempts.select(*ATTEMPT_COLUMNS).checkpoint(eager=True)
    attempts.write.mode("append").parquet(ledger_path)
    touched = attempts.select(*PERIOD).distinct()
    merged = load_status(spark.read.parquet(ledger_path).join(touched, PERIOD, "left_semi"))
    if path_exists(spark, status_path):
        current = spark.read.parquet(status_path).select(*STATUS_COLUMNS)
        merged = current.join(touched, PERIOD, "left_anti").unionByName(merged.select(*STATUS_COLUMNS))
    merged.checkpoint(eager=True).write.mode("overwrite").parquet(status_path)
