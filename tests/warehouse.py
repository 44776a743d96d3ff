"""A warehouse connector for tests: a folder in which only committed batches count.

Run as a program, it shows what a task that fails half-way leaves: ``python warehouse.py FOLDER``.
"""

from __future__ import annotations

import json
import os
import sys
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource

from triplake.sinks.batches import BatchStore, BatchWriter


class FolderStore(BatchStore):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.root = os.path.join(options["folder"], options["table"])
        self.load = uuid.uuid4().hex
        os.makedirs(self.root, exist_ok=True)

    def put(self, batch: str, rows: pa.Table) -> None:
        pq.write_table(rows, f"{self.root}/{self.load}.{batch}")
        # The second batch of partition 0 arrives, but its first task never learns so.
        marker = f"{self.root}/failed"
        if self.options.get("fail") == "once" and batch.startswith("000000") and batch.endswith("000001") and not os.path.exists(marker):
            open(marker, "w").close()
            raise OSError("the connection broke off")
        if self.options.get("fail") == "always":
            raise OSError("the warehouse is full")

    def commit(self, batches: list[str], overwrite: bool) -> None:
        before = [] if overwrite else committed(self.root)
        with open(f"{self.root}/next", "w") as out:
            json.dump({"files": before + [f"{self.load}.{b}" for b in batches], "options": self.options, "overwrite": overwrite}, out)
        os.rename(f"{self.root}/next", f"{self.root}/table")

    def abort(self) -> None:
        for name in os.listdir(self.root):
            if name.startswith(self.load):
                os.remove(f"{self.root}/{name}")


def committed(root: str) -> list[str]:
    if not os.path.exists(f"{root}/table"):
        return []
    with open(f"{root}/table") as text:
        return json.load(text)["files"]


def rows(root: str) -> list[dict]:
    return [row for name in committed(root) for row in pq.read_table(f"{root}/{name}").to_pylist()]


class Warehouse(DataSource):
    @classmethod
    def name(cls) -> str:
        return "test_warehouse"

    def writer(self, schema, overwrite: bool) -> BatchWriter:
        options = dict(self.options)
        return BatchWriter(FolderStore(options), overwrite, int(options.get("batch_rows", 100_000)))


if __name__ == "__main__":
    from triplake.sinks.tables import write_table

    session = SparkSession.builder.master("local[2,3]").config("spark.ui.enabled", "false").getOrCreate()
    session.dataSource.register(Warehouse)
    numbers = session.range(0, 100, numPartitions=4)
    for _ in range(2):
        write_table(numbers, "numbers", "test_warehouse", {"folder": sys.argv[1], "batch_rows": "10", "fail": "once"}, mode="append")
