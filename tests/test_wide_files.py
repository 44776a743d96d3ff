"""Files of many columns: code that the JVM compiles, and writes that sort no month."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from triplake.schemas import YELLOW
from triplake.sinks.staged import stage_periods

#: Bytes of a method from which on the JVM only interprets it.
TOO_LONG = 8000


@pytest.fixture(scope="module")
def trips(tmp_root) -> str:
    path = os.path.join(tmp_root, "wide.csv")
    # Made-up trips for the test.
    row = "1,2021-01-01 00:00:00,2021-01-01 00:10:00,1,1.0,1,N,1,2,1,5,0,0.5,0,0,0.3,6,2.5,,yellow_tripdata_2021-01.parquet"
    with open(path, "w") as out:
        out.write("\n".join([",".join(YELLOW.column_names), row, row]) + "\n")
    return path


def longest_method(df: DataFrame) -> int:
    parts = df._jdf.queryExecution().debug().codegenToSeq()
    return max(parts.apply(k)._3().maxMethodCodeSize() for k in range(parts.size()))


def test_periods_are_staged_without_a_sort(spark, tmp_root, monkeypatch):
    rows = spark.range(0, 1000, 1, 1).select("id", (F.col("id") % 2 + 1).cast("int").alias("month"), F.lit(None).cast("string").alias("_malformed"))
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def watched(writer, *args, **kwargs):
        seen.append(int(spark.conf.get(setting)))
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    before = spark.conf.get(setting)
    found = stage_periods(rows, os.path.join(tmp_root, "unsorted"), ["month"], [(1,), (2,)])
    assert seen == [1000] and spark.conf.get(setting) == before
    assert [r.id for r in spark.read.parquet(found[(1,)].folder).collect()] == list(range(0, 1000, 2))
    assert found[(2,)].rows == 500
