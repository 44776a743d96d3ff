"""The scheduled load: fetch what is due, store it, and record how it went.

A run takes the periods of a manifest that were not loaded within the last day, stores
their trips at ``{lake}/{service}/year=YYYY/month=M`` and appends one attempt per period
to the ledger.  Run again at the same time, it fetches only what failed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.functions.columns import ntz_literal
from triplake.operators.ledger import ATTEMPT_COLUMNS, PERIOD, pending_periods, record_attempts
from triplake.plans.months import store_months
from triplake.schemas import SERVICES
from triplake.session import path_exists, shared_root
from triplake.sources.fetch import fetch_manifest, http_opener

LEDGER_SCHEMA = "service_type string, year int, month int, status string, row_count bigint, loaded_at timestamp_ntz"


def scheduled_load(
    spark: SparkSession,
    manifest: DataFrame,
    ledger_path: str,
    status_path: str,
    lake_root: str,
    landing_root: str,
    now: dt.datetime,
    opener=http_opener,
    retries: int = 3,
) -> DataFrame:
    """Load the manifest's due periods and return the attempts added to the ledger.

    One row per period: 'success' with the rows stored, 'skipped' with 0 for a period
    loaded within a day before ``now``, or 'failed' if one of its files cannot be fetched or
    read.  A failed period keeps what the lake had.
    """
    shared_root(spark)
    known = spark.read.parquet(ledger_path) if path_exists(spark, ledger_path) else spark.createDataFrame([], LEDGER_SCHEMA)
    due = pending_periods(manifest, known, now)
    landed: dict[str, dict[tuple[int, int], list[str | None]]] = {}
    for row in fetch_manifest(due, landing_root, opener=opener, retries=retries).collect():
        landed.setdefault(row["service_type"], {}).setdefault((row["year"], row["month"]), []).append(row["landed_path"])
    outcomes = []
    for service, periods in landed.items():
        whole = {period: paths for period, paths in periods.items() if None not in paths}
        root = f"{lake_root.rstrip('/')}/{service}"
        loads = store_months(spark, SERVICES[service], whole, root, lambda year, month: f"{root}/year={year}/month={month}", name_files=True)
        stored = {period: load.rows for period, load in loads.items() if not load.error}
        outcomes += [(service, *period, "success" if period in stored else "failed", stored.get(period)) for period in periods]
    tried = spark.createDataFrame(outcomes, "service_type string, year int, month int, status string, row_count bigint")
    skipped = F.col("status").isNull()
    attempts = manifest.select(*PERIOD).distinct().join(tried, PERIOD, "left").select(
        *PERIOD,
        F.when(skipped, "skipped").otherwise(F.col("status")).alias("status"),
        F.when(skipped, F.lit(0)).otherwise(F.col("row_count")).cast("bigint").alias("row_count"),
        ntz_literal(now).alias("loaded_at"),
    ).select(*ATTEMPT_COLUMNS).checkpoint(eager=True)
    record_attempts(spark, ledger_path, status_path, attempts)
    return attempts
