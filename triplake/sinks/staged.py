"""Write periods to a hidden folder first, and publish those that are whole.

One job writes the rows of any number of periods.  Rows with a malformed value go to
folders of their own, so the files themselves tell which periods are clean, also after
tasks were repeated.  A clean period then becomes visible by a move; the others keep
what they had.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

#: Name that Spark gives the folder of a null partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class StagedPeriod:
    """Where a period's good rows lie, how many there are, and the malformed rows by column."""

    folder: str
    rows: int = 0
    malformed: dict[str, int] = field(default_factory=dict)


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def hidden_folder(root: str, purpose: str) -> str:
    """A new folder in ``root`` that Spark's readers skip."""
    return f"{root.rstrip('/')}/.{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def unsorted_writes(spark: SparkSession, most: int = 1000) -> Iterator[None]:
    """Let partitioned writes keep a file open per partition value instead of sorting each task's rows by it.

    A gzip file is read by one task, which would otherwise sort a whole month.  Only a task that meets
    more than ``most`` values sorts the rest.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stage_periods(rows: DataFrame, folder: str, columns: list[str], periods: list[tuple], compression: str = "snappy") -> dict[tuple, StagedPeriod]:
    """Write ``rows`` under ``folder`` in one job and report on each of ``periods``.

    ``columns`` hold the period, and ``_malformed`` names the first column whose value does not fit, or is null.
    """
    split = [*columns, "_malformed"]
    with unsorted_writes(rows.sparkSession):
        rows.write.partitionBy(*split).option("compression", compression).parquet(folder)
    found = {}
    for period in periods:
        place = "/".join(f"{name}={value}" for name, value in zip(columns, period))
        found[period] = StagedPeriod(f"{folder}/{place}/_malformed={NO_VALUE}")
    # Only partition values are read and row counts of file footers.
    schema = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in split)
    for *period, malformed, count in rows.sparkSession.read.schema(schema).parquet(folder).groupBy(*split).count().collect():
        staged = found[tuple(period)]
        if malformed is None:
            staged.rows = count
        else:
            staged.malformed[malformed] = count
    for staged in found.values():
        if not staged.rows and not staged.malformed:
            rows.drop(*split).limit(0).write.option("compression", compression).parquet(staged.folder)
    return found


def publish(spark: SparkSession, folder: str, target: str) -> str | None:
    """Move a staged folder to ``target``.

    What was there is not deleted but moved to a hidden folder beside it, which is returned.
    """
    (source, store), (goal, _) = _file_system(spark, folder), _file_system(spark, target)
    parent = goal.getParent()
    store.mkdirs(parent)
    aside = None
    if store.exists(goal):
        aside, _ = _file_system(spark, hidden_folder(parent.toString(), "replaced"))
        store.mkdirs(aside)
        if not store.rename(goal, aside):
            raise OSError(f"cannot move {target} aside")
    if not store.rename(source, goal):
        raise OSError(f"cannot publish {folder} as {target}")
    return aside.toString() if aside else None


def publish_files(spark: SparkSession, folder: str, columns: list[str], root: str) -> None:
    """Move the files staged by ``columns`` and one more column into the period folders of ``root``.

    The last column's value begins the names of its files.  Files of that name from an earlier try are
    moved to a hidden folder first, so that publishing again leaves no row twice.
    """
    place, store = _file_system(spark, folder + "/*=*" * (len(columns) + 1))
    for status in store.globStatus(place) or []:
        found = status.getPath()
        period = "/".join(found.toString().split("/")[-len(columns) - 1 : -1])
        name = found.getName().split("=", 1)[1]
        goal, _ = _file_system(spark, f"{root.rstrip('/')}/{period}")
        store.mkdirs(goal)
        old = [file.getPath() for file in store.listStatus(goal) if file.getPath().getName().startswith(f"{name}.")]
        if old:
            aside, _ = _file_system(spark, hidden_folder(goal.toString(), "replaced"))
            store.mkdirs(aside)
            for file in old:
                store.rename(file, aside)
        for number, file in enumerate(store.listStatus(found)):
            target, _ = _file_system(spark, f"{goal.toString()}/{name}.{number:05d}.parquet")
            if not store.rename(file.getPath(), target):
                raise OSError(f"cannot publish {target.toString()}")


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has made."""
    place, store = _file_system(spark, folder)
    store.delete(place, True)
