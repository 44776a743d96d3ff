"""The Spark CSV-line parser against a plain-Python statement of the same
rules, on the raw lines tables and on hand-made odd lines."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import rawref
from triplake.plans import raw
from triplake.plans.backfill import backfill, raw_to_revenue_report
from triplake.sources import rawcsv

HEADER = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,store_and_fwd_flag,PULocationID,fare_amount"
# Made-up lines for the test: every kind of defect the parser must catch.
ODD_LINES = [
    (1, HEADER + "\r"),
    (2, '1,2021-03-14 02:30:00,2021-03-14 02:45:00,1.0,"N",10,5.5\r'),
    (3, ""),
    (4, '2,2021-02-30 10:00:00,2021-02-30 10:05:00,1,N,10,5.5'),
    (5, '2,2021-01-01 10:00:00,2021-01-01 10:05:00,1.5,N,10,5.5'),
    (6, '2,2021-01-01 10:00:00,2021-01-01 10:05:00,1,"N,10,5.5'),
    (7, '2,2021-01-01 10:00:00,2021-01-01 10:05:00,NA,"Y ""quoted""",,abc'),
    (8, '2,2021-01-01 10:00:00,,NA,"Y ""quoted""",,7'),
    (9, 'NA,NA,NA,NA,NA,NA,NA'),
    (10, 'x' * 3000),
    (11, ',' * 6),
    (12, '2,2021-1-01 10:00:00,2021-01-01 10:05:00,1,N,10,5.5'),
    (13, '2,2021-01-01 10:00:00,2021-01-01 10:05:00,+3,N,-10,.5'),
]
FILE = "raw/yellow/2021/03/yellow_tripdata_2021_03-000.csv.gz"


@pytest.fixture(scope="module")
def odd_lines(spark):
    rows = [(FILE, n, line) for n, line in ODD_LINES]
    return spark.createDataFrame(rows, "source_file string, line_number bigint, line string")


def test_split_fields_quotes(spark):
    df = spark.createDataFrame([('a,"b,c",""""',), ('"open,x',), (",,",), ("",)], "line string")
    got = [r[0] for r in df.select(rawcsv.split_fields(F.col("line"))).collect()]
    assert got == [["a", "b,c", '"'], None, ["", "", ""], [""]]
    assert [rawref.split(r[0]) for r in df.collect()] == got


def test_odd_lines_match_plain_python(spark, odd_lines):
    got = Counter(tuple(r) for r in raw.raw_line_validation(odd_lines).collect())
    expected = Counter(rawref.validate([(FILE, n, line) for n, line in ODD_LINES]))
    assert got == expected
    reasons = {r.line_number: r.reason for r in raw.raw_line_validation(odd_lines).collect()}
    assert reasons[2] is None and reasons[4] == "timestamp" and reasons[5] == "number"
    assert reasons[6] == "field_count" and reasons[7] == "number" and reasons[8] is None
    assert reasons[9] is None and reasons[10] == "field_count" and reasons[11] is None
    assert reasons[12] == "timestamp" and reasons[13] is None
    assert 3 not in reasons and 1 not in reasons


def test_declared_types_and_dst_time(spark, odd_lines):
    rows = {r.line_number: r for r in raw.declared_schema_read(odd_lines).collect()}
    assert rows[2].tpep_pickup_datetime == dt.datetime(2021, 3, 14, 2, 30)
    assert rows[2].passenger_count == 1 and rows[2].store_and_fwd_flag == "N"
    assert rows[8].store_and_fwd_flag == 'Y "quoted"' and rows[8].tpep_dropoff_datetime is None
    assert rows[8].passenger_count is None and rows[8].PULocationID is None
    assert rows[13].passenger_count == 3 and rows[13].PULocationID == -10 and rows[13].fare_amount == 0.5
    assert set(rows) == {2, 8, 9, 11, 13}


def test_timestamps_flagged_and_strict_mode(spark, odd_lines):
    parsed = {r.line_number: r for r in raw.parse_trip_timestamps(odd_lines).collect()}
    assert parsed[4].malformed and parsed[4].pickup_datetime is None
    assert not parsed[2].malformed and not parsed[9].malformed
    with pytest.raises(Exception, match="malformed timestamp in"):
        raw.parse_trip_timestamps(odd_lines, strict=True).collect()


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_tables_match_plain_python(spark, data_root, sf):
    lines = spark.read.parquet(os.path.join(data_root, sf, "raw_csv_lines.parquet"))
    got = Counter(tuple(r) for r in raw.raw_line_validation(lines).collect())
    expected = Counter(rawref.validate([tuple(r) for r in lines.collect()]))
    assert got == expected


def test_backfill_status_lake_and_quarantine(spark, data_root, tmp_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_csv_lines.parquet"))
    root = os.path.join(tmp_root, "backfill")
    status = {(r.service_type, r.year, r.month): r for r in backfill(lines, f"{root}/lake", f"{root}/q").collect()}
    checks = list(rawref.validate([tuple(r) for r in lines.collect()]))
    accepted = Counter(f.split("/")[1:4].__repr__() for f, _, ok, _ in checks if ok)
    for (svc, year, month), row in status.items():
        key = [svc, f"{year:04d}", f"{month:02d}"].__repr__()
        if row.status == "loaded":
            assert row.rows_loaded == accepted.get(key, 0)
        else:
            assert row.status == "missing" and row.rows_loaded is None
    assert status[("green", 2021, 8)].status == "missing"
    lake = spark.read.parquet(f"{root}/lake")
    assert lake.count() == sum(1 for c in checks if c[2])
    quarantine = spark.read.parquet(f"{root}/q")
    assert quarantine.count() == sum(1 for c in checks if not c[2])
    assert set(quarantine.columns) >= {"source_file", "line_number", "reason", "line"}
    before = Counter(tuple(r) for r in lake.collect())
    backfill(lines, f"{root}/lake", f"{root}/q", services=["yellow"], years=[2021], months=[1])
    assert Counter(tuple(r) for r in spark.read.parquet(f"{root}/lake").collect()) == before


def test_raw_to_report_counts_only_accepted(spark, data_root, tmp_root):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_csv_lines.parquet"))
    root = os.path.join(tmp_root, "raw_report")
    raw_to_revenue_report(lines, f"{root}/lake", f"{root}/q", f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    files = [f for f in os.listdir(f"{root}/report") if f.endswith(".parquet")]
    assert len(files) == 1 and os.path.exists(f"{root}/report/_SUCCESS")
    accepted = sum(1 for c in rawref.validate([tuple(r) for r in lines.collect()]) if c[2])
    trips = spark.read.parquet(f"{root}/lake").count()
    assert trips == accepted
    assert report.agg(F.sum(F.col("revenue_monthly_fare").isNotNull().cast("int"))).first()[0] > 0


def test_split_matches_plain_python_on_random_lines(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Made-up lines for the test: random mixes of commas, quotes and text.
    line = st.text(alphabet=st.sampled_from(['a', 'b', '1', '.', ' ', ',', '"', 'N']), max_size=30)

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(line, min_size=200, max_size=200))
    def check(lines):
        df = spark.createDataFrame([(x,) for x in lines], "line string")
        got = [r[0] for r in df.select(rawcsv.split_fields(F.col("line"))).collect()]
        assert got == [rawref.split(x) for x in lines]

    check()


def test_validation_matches_plain_python_on_random_lines(spark):
    import random

    # Made-up field values for the test, valid and deliberately invalid.
    values = ["", "NA", "1", "1.0", "2.5", "-3", "+.5", "1.", ".", "1e5", "x", '"N"', '"a,b"', "N",
              "2021-01-02 03:04:05", "2021-02-30 10:00:00", "2021-1-2 03:04:05", '"2021-01-02 03:04:05"']
    header = HEADER.split(",")
    rng = random.Random(11)
    lines = [(FILE, 1, HEADER)]
    for n in range(2, 1500):
        width = len(header) + rng.choice([0, 0, 0, 0, -1, 1])
        lines.append((FILE, n, ",".join(rng.choice(values) for _ in range(max(width, 1)))))
    other = FILE.replace("2021_03", "2021_04").replace("/03/", "/04/")
    lines.append((other, 1, HEADER + ",surcharge_note"))
    for n in range(2, 400):
        lines.append((other, n, ",".join(rng.choice(values) for _ in range(len(header) + 1))))
    df = spark.createDataFrame(lines, "source_file string, line_number bigint, line string")
    got = Counter(tuple(r) for r in raw.raw_line_validation(df).collect())
    assert got == Counter(rawref.validate(lines))
    typed = {(r.source_file, r.line_number) for r in raw.declared_schema_read(df).collect()}
    accepted = {(f, n) for f, n, ok, _ in rawref.validate(lines) if ok}
    assert typed == accepted
