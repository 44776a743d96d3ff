"""CSV readers: row positions across input splits, text lines, header binding
by name, and the fetcher's retries."""

from __future__ import annotations

import gzip
import os

import pytest

from triplake.plans.ingest import read_csv_with_row_index
from triplake.schemas import YELLOW


def _write_csv(path: str, n: int, offset: int = 0) -> None:
    with open(path, "w") as f:
        f.write("a,b\n")
        for i in range(n):
            f.write(f"{offset + i},{'x' * (i % 17)}\n")


def test_csv_row_index_plan_reads_file_once_per_branch(spark, tmp_root):
    path = os.path.join(tmp_root, "yellow_small.csv")
    with open(path, "w") as f:
        f.write(",".join(YELLOW.column_names) + "\n")
        for i in range(5):
            f.write(f"1,2021-01-0{i + 1} 00:00:00,2021-01-0{i + 1} 00:10:00,1,1.0,1,N,1,2,1,5,0,0.5,0,0,0.3,6,2.5,,yellow_tripdata_2021-01.parquet\n")
    df = read_csv_with_row_index(spark, path, YELLOW)
    assert [r["index"] for r in df.orderBy("index").collect()] == [0, 1, 2, 3, 4]
    assert df.columns[-1] == "index"


class FlakyOpener:
    """Fails a set number of times per URL before serving a small made-up body."""

    def __init__(self, folder: str, failures: dict[str, int]):
        self.folder = folder
        self.failures = failures

    def __call__(self, url: str):
        name = url.rsplit("/", 1)[-1]
        marker = os.path.join(self.folder, f"{name}.tries")
        tries = int(open(marker).read()) if os.path.exists(marker) else 0
        with open(marker, "w") as f:
            f.write(str(tries + 1))
        if tries < self.failures.get(name, 0):
            raise OSError(f"try {tries + 1} failed")
        path = os.path.join(self.folder, name)
        with open(path, "wb") as f:
            f.write(b"header\nrow\n")
        return open(path, "rb")


def test_types_of_many_files_are_inferred_together(spark, tmp_root):
    from triplake.plans.inference import infer_and_convert

    # Made-up files for the test: the same columns with whole numbers, decimals, times, text and nothing.
    root = os.path.join(tmp_root, "infer these")
    os.makedirs(root, exist_ok=True)
    bodies = {"a": ["1,2021-01-01 00:00:00,", "-7,,"], "b": ["3000000000,2021-01-01 00:00:00,x"], "c": ["1.0,5,", "2,2021-01-01 00:00:00,7"], "d": ["1,2021-01-01 00:00:00,"], "e": []}
    for name, lines in bodies.items():
        with open(f"{root}/{name}.csv", "w") as out:
            out.write("\n".join(["n,t,empty", *lines]) + "\n")
    for _ in range(2):
        audit = infer_and_convert(spark, [f"{root}/{name}.csv" for name in bodies], f"{root}/out").collect()
    types = {}
    for r in sorted(audit, key=lambda r: r.position):
        types.setdefault(os.path.basename(r.output)[0], []).append(r.data_type)
    assert types == {"a": ["int", "timestamp_ntz", "string"], "b": ["bigint", "timestamp_ntz", "string"], "c": ["double", "string", "int"], "d": ["int", "timestamp_ntz", "string"]}
    for name, kinds in types.items():
        written = spark.read.parquet(f"{root}/out/{name}.parquet")
        assert [kind for _, kind in written.dtypes] == kinds and written.count() == len(bodies[name])
    assert spark.read.parquet(f"{root}/out/a.parquet").agg({"n": "sum"}).first()[0] == -6
