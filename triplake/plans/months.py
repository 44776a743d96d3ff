"""Store the landed CSV files of many months in one job; a bad month fails alone."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from triplake.plans.apart import apart
from triplake.schemas import ServiceSpec
from triplake.sinks.staged import discard, hidden_folder, publish, stage_periods
from triplake.sources.csv import read_trip_csv

log = logging.getLogger(__name__)

#: Fetched files land in a folder of their year and month.
LANDED = r"/(\d{4})/(\d{2})/[^/]+$"


@dataclass
class MonthLoad:
    """What became of a month: the rows in its files, and why it was not stored, if so."""

    rows: int | None
    error: str | None = None


def store_months(
    spark: SparkSession,
    spec: ServiceSpec,
    files: dict[tuple[int, int], list[str]],
    root: str,
    target: Callable[[int, int], str],
    compression: str = "snappy",
    name_files: bool = False,
) -> dict[tuple[int, int], MonthLoad]:
    """Replace each month at ``target(year, month)``, below ``root``, with the trips of its landed files.

    One job writes all months, however many there are.  A month with a malformed value or an unreadable
    file is not stored and keeps what it had.  With ``name_files`` rows without ``source_file`` get
    the name of their file.
    """

    def load(some: list[tuple[int, int]]) -> dict[tuple[int, int], MonthLoad]:
        rows = read_trip_csv(spark, [path for period in some for path in files[period]], spec, strict=False)
        if name_files:
            rows = rows.withColumn("source_file", F.coalesce("source_file", F.regexp_extract("_file", r"[^/]+$", 0)))
        year, month = (F.regexp_extract("_file", LANDED, part).cast("int").alias(name) for part, name in ((1, "year"), (2, "month")))
        staging = hidden_folder(root, "staged")
        try:
            staged = stage_periods(rows.select(*spec.column_names, year, month, "_malformed"), staging, ["year", "month"], some, compression)
            loads = {}
            for period, found in staged.items():
                total = found.rows + sum(found.malformed.values())
                if found.malformed:
                    loads[period] = MonthLoad(total, "malformed values: " + ", ".join(f"{n} in {name}" for name, n in sorted(found.malformed.items())))
                else:
                    publish(spark, found.folder, target(*period))
                    loads[period] = MonthLoad(total)
        finally:
            discard(spark, staging)
        return loads

    stored, failed = apart(sorted(files), load)
    log.info("%s: types %s", spec.name, spec.struct().simpleString())
    for (year, month), found in sorted(stored.items()):
        log.info("%s %d-%02d: %s rows, %s", spec.name, year, month, found.rows, found.error or "stored")
    return stored | {period: MonthLoad(None, error) for period, error in failed.items()}
