"""Web to lake: fetch monthly trip CSV files and store each month as one
gzip-compressed Parquet file at ``{lake}/{color}/{color}_tripdata_{year}-{MM}.parquet``.

One call handles every requested month of a service.  The downloads run on
executors with retries (``triplake.sources.fetch``).  One job then reads all landed
months, bound to the service's declared types by header name (so green's
``lpep_`` names are never assumed to be ``tpep_``), and stages them; clean months are
published.  A month with a malformed value fails alone and keeps its previous
file, and a rerun replaces a month's file instead of adding a copy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.plans.months import store_months
from triplake.schemas import SERVICES
from triplake.sources.fetch import fetch_manifest, http_opener


@dataclass
class PeriodOutcome:
    year: int
    month: int
    status: str
    rows: int | None
    path: str | None
    detail: str | None = None


def monthly_files(spark: SparkSession, services: list[str], years: list[int], months: list[int], base_url: str) -> DataFrame:
    """``(service_type, year, month, url)`` of every combination, with zero-padded file names.

    ``{service}`` in ``base_url`` stands for the service.
    """
    each = lambda values: F.explode(F.array(*(F.lit(v) for v in values)))
    rows = spark.range(1)
    for name, values in (("service_type", services), ("year", years), ("month", months)):
        rows = rows.withColumn(name, each(values))
    folder = F.replace(F.lit(base_url.rstrip("/")), F.lit("{service}"), F.col("service_type"))
    name = F.format_string("/%s_tripdata_%04d-%02d.csv.gz", "service_type", "year", "month")
    return rows.select("service_type", "year", "month", F.concat(folder, name).alias("url")).distinct()


def lake_file(lake_root: str, color: str, year: int, month: int) -> str:
    return f"{lake_root.rstrip('/')}/{color}/{color}_tripdata_{year:04d}-{month:02d}.parquet"


def web_to_lake(
    spark: SparkSession,
    color: str,
    year: int,
    months: list[int],
    lake_root: str,
    landing_root: str,
    base_url: str,
    opener=http_opener,
    retries: int = 3,
) -> list[PeriodOutcome]:
    """Fetch and store every requested month; return one outcome per month.

    A month is 'loaded', 'missing' if it could not be fetched, or 'failed' if a value is malformed
    or its file cannot be read.
    """
    spec = SERVICES[color]
    manifest = monthly_files(spark, [color], [year], months, base_url)
    fetched = fetch_manifest(manifest, landing_root, opener=opener, retries=retries).collect()
    landed = {(r["year"], r["month"]): [r["landed_path"]] for r in fetched if r["status"] == "fetched"}
    target = partial(lake_file, lake_root, color)
    loads = store_months(spark, spec, landed, f"{lake_root.rstrip('/')}/{color}", target, compression="gzip")
    outcomes = []
    for row in sorted(fetched, key=lambda r: r["month"]):
        period = (row["year"], row["month"])
        if period not in loads:
            outcomes.append(PeriodOutcome(*period, "missing", None, None, row["error"]))
        elif loads[period].error:
            outcomes.append(PeriodOutcome(*period, "failed", loads[period].rows, None, loads[period].error))
        else:
            outcomes.append(PeriodOutcome(*period, "loaded", loads[period].rows, target(*period)))
    return outcomes


def read_lake_months(spark: SparkSession, lake_root: str, color: str, year: int, months: list[int], outcomes=None) -> DataFrame:
    """The lake files of the requested months that exist, read back."""
    spec = SERVICES[color]
    loaded = {o.month for o in outcomes if o.status == "loaded"} if outcomes is not None else set(months)
    paths = [lake_file(lake_root, color, year, m) for m in months if m in loaded]
    if not paths:
        return spark.createDataFrame([], spec.struct())
    return spark.read.parquet(*paths).select(*spec.column_names)
