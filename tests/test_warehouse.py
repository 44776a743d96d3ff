"""Writes through a warehouse connector: what reaches it, and what failures leave behind."""

from __future__ import annotations

import json
import os
import subprocess
import sys
import tempfile

import pytest

import warehouse
from triplake.operators.harmonize import harmonized_trips
from triplake.operators.revenue import monthly_revenue
from triplake.plans.ingest import lake_to_table, revenue_report_to_table
from triplake.session import ship_package


@pytest.fixture
def folder(spark):
    ship_package(spark)
    spark.dataSource.register(warehouse.Warehouse)
    return tempfile.mkdtemp()


def test_report_reaches_the_connector(spark, data_root, folder):
    yellow, green = (f"{data_root}/sf0.001/{name}_trips.parquet" for name in ("yellow", "green"))
    write = lambda **more: revenue_report_to_table(spark, yellow, green, "revenue", "test_warehouse", options={"folder": folder, "bucket": "staging", **more.pop("options", {})}, **more)
    groups = monthly_revenue(harmonized_trips(spark.read.parquet(yellow), spark.read.parquet(green))).count()
    for mode, times in (("overwrite", 1), ("append", 2), ("overwrite", 1)):
        write(mode=mode)
        assert len(warehouse.rows(f"{folder}/revenue")) == times * groups
    with open(f"{folder}/revenue/table") as text:
        seen = json.load(text)
    assert seen["overwrite"] and seen["options"] == {"folder": folder, "bucket": "staging", "table": "revenue"}
    files = set(os.listdir(f"{folder}/revenue"))
    with pytest.raises(Exception, match="the warehouse is full"):
        write(options={"fail": "always"})
    assert len(warehouse.rows(f"{folder}/revenue")) == groups and set(os.listdir(f"{folder}/revenue")) == files


def test_lake_periods_reach_the_connector(spark, folder):
    spark.sql("SELECT cast(null AS double) AS passenger_count, 2021 AS year, 1 AS month").write.partitionBy("year", "month").parquet(f"{folder}/lake")
    for times in (1, 2):
        lake_to_table(spark, f"{folder}/lake", [2021], [1], "trips", fmt="test_warehouse", options={"folder": folder})
        assert warehouse.rows(f"{folder}/trips") == [{"passenger_count": 0.0}] * times


def test_a_task_that_fails_half_way_and_runs_again_doubles_no_row():
    folder = tempfile.mkdtemp()
    here = os.path.dirname(os.path.abspath(__file__))
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([os.path.dirname(here), here])}
    done = subprocess.run([sys.executable, f"{here}/warehouse.py", folder], env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    root = f"{folder}/numbers"
    assert os.path.exists(f"{root}/failed")
    assert sorted(row["id"] for row in warehouse.rows(root)) == sorted([*range(100)] * 2)
    # The batches of the failed try are still there, but no commit names them.
    assert len([name for name in os.listdir(root) if "." in name]) == len(warehouse.committed(root)) + 2
