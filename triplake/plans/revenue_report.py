"""Monthly revenue report job: yellow and green trips to one Parquet report.

    python -m triplake.plans.revenue_report \
        --input_yellow 'lake/yellow/*/*' --input_green 'lake/green/*/*' --output reports/revenue

Reads both feeds, harmonises them, reports the trip count per service, builds
the monthly revenue per pickup zone and service, and replaces ``--output``
with the report as a single Parquet file plus a ``_SUCCESS`` marker.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.harmonize import harmonized_trips
from triplake.operators.revenue import monthly_revenue, trips_per_service
from triplake.session import build_session, fresh_dir
from triplake.sinks.files import write_single_file_report
from triplake.sources.tables import read_parquet

log = logging.getLogger(__name__)


def run_revenue_report(
    spark: SparkSession, input_yellow: str | list[str], input_green: str | list[str], output: str
) -> dict[str, int]:
    """Build the report and write it; return the trip count per service.

    The counts are one small aggregate over the two scans (only row counts,
    no columns are read) and are logged before the report is built.
    """
    yellow = read_parquet(spark, *([input_yellow] if isinstance(input_yellow, str) else input_yellow))
    green = read_parquet(spark, *([input_green] if isinstance(input_green, str) else input_green))
    trips = harmonized_trips(yellow, green)
    counts = {r["service_type"]: r["count"] for r in trips_per_service(trips).collect()}
    log.info("trips per service: %s", counts)
    write_single_file_report(monthly_revenue(trips), output)
    return counts


def monthly_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report job over the trip tables in ``tables_dir`` into a fresh
    folder under the shared root and return the report read back."""
    output = fresh_dir(spark, "monthly_revenue_report")
    run_revenue_report(
        spark,
        f"{tables_dir}/yellow_trips.parquet",
        f"{tables_dir}/green_trips.parquet",
        output,
    )
    return spark.read.parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Monthly revenue per pickup zone and service")
    parser.add_argument("--input_yellow", required=True)
    parser.add_argument("--input_green", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session("monthly_revenue_report")
    counts = run_revenue_report(spark, args.input_yellow, args.input_green, args.output)
    print(counts)


if __name__ == "__main__":
    main()
