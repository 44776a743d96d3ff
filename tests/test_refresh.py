"""The revenue report after periods were published anew."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from compare import rows_of
from triplake.operators.revenue import monthly_revenue
from triplake.plans.backfill import harmonize_lake
from triplake.plans.refresh import merged_revenue, refresh_report
from triplake.schemas import RAW_HEADERS
from triplake.sinks.tables import write_table


def lines(spark, files):
    """Made-up raw files: for each service and month the pickup days, and the number of broken lines."""
    rows = []
    for (service, month), (days, broken) in files.items():
        header = RAW_HEADERS[service]
        name = f"raw/{service}/2021/{month:02d}/{service}_tripdata_2021_{month:02d}-000.csv.gz"
        pickup = next(c for c in header if c.endswith("pickup_datetime"))
        texts = [",".join(header)]
        texts += [",".join({pickup: f"{day} 08:00:00", "PULocationID": "7", "fare_amount": "2.5", "passenger_count": "" if k % 2 else "3"}.get(c, "") for c in header) for k, day in enumerate(days)]
        rows += [(name, n, text) for n, text in enumerate(texts + ["broken"] * broken, 1)]
    return spark.createDataFrame(rows, "source_file string, line_number long, line string")


def test_report_equals_a_full_run_after_every_release(spark):
    root, table = tempfile.mkdtemp(), f"revenue_{uuid.uuid4().hex[:8]}"
    load = lambda files: {tuple(r)[:3]: tuple(r)[3:] for r in refresh_report(
        lines(spark, files), f"{root}/lake", f"{root}/sums", f"{root}/rejected", table, limit=0.4, path=f"{root}/table").collect()}
    full = lambda: rows_of(monthly_revenue(harmonize_lake(spark.read.parquet(f"{root}/lake"))).collect(), digits=10)
    report = lambda: rows_of(spark.table(table).collect(), digits=10)
    # The January file also has a trip of February, and the December one nothing else.
    first = {("yellow", 1): (["2021-01-03", "2021-01-04", "2021-02-01"], 0), ("green", 1): (["2021-01-05"], 0), ("yellow", 2): (["2021-02-07"] * 3, 2)}
    assert load(first) == {("yellow", 2021, 1): ("replaced", 3, 0), ("green", 2021, 1): ("replaced", 1, 0), ("yellow", 2021, 2): ("replaced", 3, 2)}
    assert report() == full() and len(report()) == 3
    again = load(first)
    assert again["yellow", 2021, 2] == ("replaced", 3, 2) and report() == full()
    second = {("yellow", 1): (["2021-03-03"], 0), ("green", 1): ([], 0), ("yellow", 2): (["2021-02-08"], 1)}
    assert load(second) == {("yellow", 2021, 1): ("replaced", 1, 0), ("green", 2021, 1): ("replaced", 0, 0), ("yellow", 2021, 2): ("kept", 0, 1)}
    assert report() == full()
    assert sorted((r.service_type, r.revenue_month.month, r.revenue_monthly_fare) for r in spark.table(table).collect()) == [("yellow", 2, 7.5), ("yellow", 3, 2.5)]
    rejected = spark.read.parquet(f"{root}/rejected").where("month = 2").collect()
    assert [(r.line_number, r.line) for r in rejected] == [(3, "broken")]


def test_a_failed_write_leaves_the_table(spark):
    root, table = tempfile.mkdtemp(), f"numbers_{uuid.uuid4().hex[:8]}"
    write_table(spark.range(3), table, path=root)
    with pytest.raises(Exception, match="stop"):
        write_table(spark.range(5).selectExpr("if(id = 4, raise_error('stop'), id) AS id"), table, path=root)
    assert spark.table(table).count() == 3
    write_table(spark.range(4), table, path=root)
    assert spark.table(table).count() == 4
    write_table(spark.range(2).selectExpr("id AS other"), table, path=root)
    assert spark.table(table).columns == ["other"]
