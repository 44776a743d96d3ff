"""Scheduled loads, raw-zone downloads and lake repair where files are short, bad or empty."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

from triplake.plans.raw_zone import download_raw_zone
from triplake.plans.repair import repair_lake
from triplake.plans.scheduled import scheduled_load
from triplake.schemas import YELLOW

NOW = dt.datetime(2022, 1, 10)


class Folder:
    """Serves the files of a folder as if they were URLs, and notes which were asked for."""

    def __init__(self, root):
        self.root = root

    def __call__(self, url):
        with open(f"{self.root}/asked", "a") as out:
            out.write(url + "\n")
        return open(f"{self.root}/{url}", "rb")

    def asked(self):
        with open(f"{self.root}/asked") as lines:
            return sorted(lines.read().split())


def serve(root, name, days, pickup="2021-03-{:02d} 10:00:00"):
    """A made-up monthly file with one trip per day."""
    with gzip.open(f"{root}/{name}", "wt") as out:
        out.write("tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID\n")
        out.writelines(f"{pickup.format(d)},2021-03-{d:02d} 11:00:00,5\n" for d in range(1, days + 1))


def test_a_run_stores_good_months_and_the_next_one_takes_only_the_rest(spark):
    root, web = tempfile.mkdtemp(), Folder(tempfile.mkdtemp())
    manifest = spark.createDataFrame([("yellow", 2021, m, f"m{m}.csv.gz") for m in (1, 2, 3, 4, 4)], "service_type string, year int, month int, url string")
    serve(web.root, "m1.csv.gz", 3)
    serve(web.root, "m2.csv.gz", 2, pickup="soon")
    serve(web.root, "m3.csv.gz", 1)
    run = lambda now: {r.month: (r.status, r.row_count) for r in scheduled_load(
        spark, manifest, f"{root}/ledger", f"{root}/status", f"{root}/lake", f"{root}/landing", now, opener=web).collect()}
    months = lambda: {r.month: r["count"] for r in spark.read.parquet(f"{root}/lake/yellow").groupBy("month").count().collect()}
    assert run(NOW) == {1: ("success", 3), 2: ("failed", None), 3: ("success", 1), 4: ("failed", None)}
    assert months() == {1: 3, 3: 1}
    assert web.asked() == ["m1.csv.gz", "m2.csv.gz", "m3.csv.gz"] + ["m4.csv.gz"] * 4
    os.truncate(f"{web.root}/asked", 0)
    serve(web.root, "m2.csv.gz", 2)
    serve(web.root, "m4.csv.gz", 0)
    assert run(NOW) == {1: ("skipped", 0), 2: ("success", 2), 3: ("skipped", 0), 4: ("success", 0)}
    assert web.asked() == ["m2.csv.gz", "m4.csv.gz"]
    serve(web.root, "m1.csv.gz", 0)
    assert run(NOW + dt.timedelta(days=2))[1] == ("success", 0)
    assert months() == {2: 2, 3: 1}
    assert spark.read.parquet(f"{root}/ledger").count() == 12


def test_short_files_are_not_kept_and_counts_are_those_of_the_text(spark):
    root, web = tempfile.mkdtemp(), Folder(tempfile.mkdtemp())
    name = "yellow_tripdata_2021_{}.csv.gz"
    whole = gzip.compress("a\r\n\né\n".encode()) + gzip.compress(b"joined\n")
    for part, data in (("01-001", whole), ("01-002", whole[:-9]), ("02-001", whole[:12])):
        with open(f"{web.root}/{name.format(part)}", "wb") as out:
            out.write(data)
    files = [(f"raw/{name.format(p)}", name.format(p)) for p in ("01-001", "01-002", "02-001", "03-001")]
    published = spark.createDataFrame(files, "source_file string, url string")
    for _ in range(2):
        got = {(r.year, r.month): tuple(r)[3:] for r in download_raw_zone(published, ["yellow"], [2020, 2021], f"{root}/zone", web).collect()}
        assert len(got) == 24 and got[2020, 1] == ("missing", None, None, None, 0)
        assert got[2021, 1] == ("fetched", 1, 4, 14, 1)
        assert got[2021, 2] == got[2021, 3] == ("missing", None, None, None, 1)
        assert os.listdir(f"{root}/zone/raw") == [name.format("01-001")]
        with open(f"{root}/zone/raw/{name.format('01-001')}", "rb") as stored:
            assert stored.read() == whole


def test_repair_never_changes_a_value(spark):
    root = tempfile.mkdtemp()
    months = {1: "cast(null AS string) AS airport_fee, 1L AS VendorID", 2: "1.25D AS airport_fee, 2L AS VendorID", 3: "'free' AS airport_fee, 3L AS VendorID", 4: "'1.5' AS airport_fee, 1.5D AS VendorID"}
    for month, columns in months.items():
        spark.sql(f"SELECT {columns}").write.parquet(f"{root}/lake/year=2021/month={month}")
    report, failed = repair_lake(spark, f"{root}/lake", f"{root}/new", YELLOW.struct())
    assert sorted(tuple(r) for r in report.collect()) == [("VendorID", "bigint", 3), ("VendorID", "double", 1), ("airport_fee", "double", 1), ("airport_fee", "string", 3)]
    assert sorted(folder[-1] for folder in failed) == ["3", "4"]
    rows = lambda: sorted(((r.month, r.VendorID, r.airport_fee) for r in spark.read.parquet(f"{root}/new").collect()), key=str)
    assert rows() == [(1, 1, None), (2, 2, 1.25)]
    report, failed = repair_lake(spark, f"{root}/new", f"{root}/again", YELLOW.struct())
    assert report.count() == 0 and not failed
    assert rows() == sorted(((r.month, r.VendorID, r.airport_fee) for r in spark.read.parquet(f"{root}/again").collect()), key=str)
