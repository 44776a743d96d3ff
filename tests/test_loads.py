"""Loading jobs on made-up monthly files: a reordered header, a missing month
and a corrupt month."""

from __future__ import annotations

import gzip
import os

import pytest

from triplake.plans.web_to_lake import read_lake_months, web_to_lake
from triplake.schemas import GREEN


class FolderServer:
    """Serves URLs under a base from a folder; a missing file fails every try."""

    def __init__(self, base: str, folder: str):
        self.base, self.folder = base, folder

    def __call__(self, url: str):
        return open(os.path.join(self.folder, url[len(self.base):].lstrip("/")), "rb")


def _green_csv(path: str, rows: list[list[str]]) -> None:
    with gzip.open(path, "wt") as f:
        f.write(",".join(GREEN.column_names) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def _green_row(pickup: str) -> list[str]:
    values = {n: "" for n in GREEN.column_names}
    values.update({"VendorID": "2", "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": pickup,
                   "PULocationID": "7", "DOLocationID": "8", "fare_amount": "9.5",
                   "source_file": "green_tripdata_2021-01.parquet"})
    return [values[n] for n in GREEN.column_names]


def test_web_to_lake_reports_missing_and_corrupt_months(spark, tmp_root):
    # Made-up monthly files for the test: January is good, February is a
    # deliberately truncated gzip, March was never published.
    served = os.path.join(tmp_root, "served_green")
    os.makedirs(served, exist_ok=True)
    _green_csv(os.path.join(served, "green_tripdata_2021-01.csv.gz"), [_green_row("2021-01-03 10:00:00"), _green_row("2021-01-04 11:00:00")])
    good = open(os.path.join(served, "green_tripdata_2021-01.csv.gz"), "rb").read()
    with open(os.path.join(served, "green_tripdata_2021-02.csv.gz"), "wb") as f:
        f.write(good[: len(good) // 2])
    base = "https://host/green"
    lake = os.path.join(tmp_root, "green_lake")
    outcomes = {o.month: o for o in web_to_lake(spark, "green", 2021, [1, 2, 3], lake, os.path.join(tmp_root, "green_landing"),
                                                base_url=base, opener=FolderServer(base, served))}
    assert outcomes[1].status == "loaded" and outcomes[1].rows == 2
    assert outcomes[2].status == "failed" and outcomes[3].status == "missing"
    rows = read_lake_months(spark, lake, "green", 2021, [1, 2, 3], list(outcomes.values())).collect()
    assert len(rows) == 2 and rows[0].lpep_pickup_datetime.year == 2021
    again = web_to_lake(spark, "green", 2021, [1], lake, os.path.join(tmp_root, "green_landing"), base_url=base, opener=FolderServer(base, served))
    assert again[0].status == "loaded"
    assert read_lake_months(spark, lake, "green", 2021, [1]).count() == 2


def test_web_months_load_in_one_job_and_a_bad_one_fails_alone(spark, tmp_root):
    # Made-up months for the test: one has a fare that is no number, one a time that is none, one no trips.
    served = os.path.join(tmp_root, "served strict")
    os.makedirs(served, exist_ok=True)
    serve = lambda month, rows: _green_csv(os.path.join(served, f"green_tripdata_2021-{month:02d}.csv.gz"), rows)
    good = _green_row("2021-01-03 10:00:00")
    fare, time = ([*good], [*good])
    fare[GREEN.column_names.index("fare_amount")] = "abc"
    time[GREEN.column_names.index("lpep_dropoff_datetime")] = "2021-01-03 25:00:00"
    months = {1: [good], 2: [good, fare, fare], 3: [time], 4: [], **{m: [good] * m for m in range(5, 13)}}
    base, lake = "https://host/green", os.path.join(tmp_root, "lake of green")

    def load(asked):
        before = len(spark.sparkContext.statusTracker().getJobIdsForGroup("months"))
        spark.sparkContext.setJobGroup("months", "web months")
        found = web_to_lake(spark, "green", 2021, asked, lake, os.path.join(tmp_root, "landing strict"), base_url=base, opener=FolderServer(base, served))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("months")) - before
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return {o.month: o for o in found}, jobs

    for month, rows in months.items():
        serve(month, rows)
    outcomes, all_jobs = load(list(months))
    assert {m: (o.status, o.rows) for m, o in outcomes.items()} == {m: ("failed" if m in (2, 3) else "loaded", len(rows)) for m, rows in months.items()}
    assert "2 in fare_amount" in outcomes[2].detail and "1 in lpep_dropoff_datetime" in outcomes[3].detail
    assert read_lake_months(spark, lake, "green", 2021, list(months), outcomes.values()).count() == 1 + sum(range(5, 13))
    _, two_jobs = load([5, 6])
    assert all_jobs <= two_jobs + 1  # the month without trips has a write of its own
    serve(5, [fare])
    serve(6, [good])
    outcomes, _ = load([5, 6])
    assert outcomes[5].status == "failed" and outcomes[6].rows == 1
    assert read_lake_months(spark, lake, "green", 2021, [5]).count() == 5 and read_lake_months(spark, lake, "green", 2021, [6]).count() == 1


def test_backfill_files_isolates_a_corrupt_period(spark, tmp_root):
    from triplake.plans.backfill import backfill_files

    # Made-up raw files for the test: January reads, February is a
    # deliberately truncated gzip.
    folder = os.path.join(tmp_root, "raw_files", "green", "2021")
    os.makedirs(os.path.join(folder, "01"), exist_ok=True)
    os.makedirs(os.path.join(folder, "02"), exist_ok=True)
    jan = os.path.join(folder, "01", "green_tripdata_2021_01-000.csv.gz")
    _green_csv(jan, [_green_row("2021-01-03 10:00:00"), _green_row("2021-01-04 11:00:00"), _green_row("bad time")])
    feb = os.path.join(folder, "02", "green_tripdata_2021_02-000.csv.gz")
    body = open(jan, "rb").read()
    with open(feb, "wb") as f:
        f.write(body[: len(body) // 2])
    root = os.path.join(tmp_root, "raw_files_out")
    status = {(r.month): r for r in backfill_files(spark, [jan, feb], f"{root}/lake", f"{root}/q", ["green"], [2021], [1, 2, 3]).collect()}
    assert status[1].status == "loaded" and status[1].rows_loaded == 2 and status[1].rows_rejected == 1
    assert status[2].status == "failed" and status[2].rows_loaded is None
    assert status[3].status == "missing"
    assert spark.read.parquet(f"{root}/lake").count() == 2


def test_zone_conversion_refuses_existing_target(spark, tmp_root):
    from triplake.plans.ingest import zones_to_parquet

    # Made-up zone rows for the test, with trailing spaces and an empty field.
    path = os.path.join(tmp_root, "zones.csv")
    with open(path, "w") as f:
        f.write("LocationID,Borough,Zone,service_zone\n1,Northmere,Roslor Gardens  ,Core Zone\n2,,Berul Park,\n")
    out = os.path.join(tmp_root, "zones_pq")
    zones_to_parquet(spark, path, out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    rows = {r.LocationID: r for r in spark.read.parquet(out).collect()}
    assert rows["1"].Zone == "Roslor Gardens  " and rows["2"].Borough is None
    with pytest.raises(Exception):
        zones_to_parquet(spark, path, out)
