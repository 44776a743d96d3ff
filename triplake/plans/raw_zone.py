"""Download published monthly files to the raw zone and report what arrived."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators.ledger import PERIOD
from triplake.plans.web_to_lake import monthly_files
from triplake.session import fresh_dir, path_exists, ship_package, stored
from triplake.sources.fetch import exists, fetch_changed, fetch_files, http_opener, http_source, set_aside
from triplake.sources.rawcsv import file_period

SYNC_COLUMNS = ["source_file", "action", "lines", "bytes", "tag", "error", "at"]
SYNC_LOG = "source_file string, action string, lines long, bytes long, tag string, error string, at timestamp_ntz"


def published_files(spark: SparkSession, services: list[str], years: list[int], base_url: str) -> DataFrame:
    """``source_file, url`` of every monthly file of the given services and years, as the raw zone names them."""
    files = monthly_files(spark, services, years, list(range(1, 13)), base_url)
    name = F.format_string("%1$s/%2$04d/%3$02d/%1$s_tripdata_%2$04d_%3$02d.csv.gz", *PERIOD)
    return files.select(name.alias("source_file"), "url")


def download_raw_zone(published: DataFrame, services: list[str], years: list[int], root: str, opener=http_opener, retries: int = 3) -> DataFrame:
    """Fetch every file of the given services and years; one row per service, year and month.

    ``published`` lists files as ``source_file, url``; a file belongs to the period that its
    name states, and is stored unchanged at ``{root}/{source_file}``, in place of an earlier
    copy.  ``files``, ``lines`` and ``bytes`` (unzipped) are null for a period of which nothing
    arrived.  ``failed`` counts the files that could not be fetched; they don't stop the others.
    """
    spark = published.sparkSession
    service, year, month = (c.alias(name) for c, name in zip(file_period("source_file"), PERIOD))
    asked = published.where(service.isin(services) & year.isin(years))
    report = f"{fresh_dir(spark, 'raw_zone')}/files"
    fetch_files(asked, root, opener, retries).write.parquet(report)
    arrived = spark.read.parquet(report).select(service, year, month, "*").groupBy(*PERIOD).agg(
        F.count_if("fetched").alias("files"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes"), F.count_if(~F.col("fetched")).alias("failed")
    )
    wanted = spark.createDataFrame([(s, y, m) for s in services for y in years for m in range(1, 13)], "service_type string, year int, month int")
    return wanted.join(arrived, PERIOD, "left").select(
        *PERIOD,
        F.when(F.col("files") > 0, "fetched").otherwise("missing").alias("status"),
        F.nullif("files", F.lit(0)).alias("files"), "lines", "bytes",
        F.coalesce("failed", F.lit(0)).alias("failed"),
    )


def sync_raw_zone(
    offered: DataFrame, services: list[str], years: list[int], root: str, log_path: str, source: Callable = http_source, retries: int = 3
) -> DataFrame:
    """Bring the raw zone's files of some services and years in line with what is offered now.

    ``offered`` lists files as ``source_file, url``.  Returns one row per file that is offered or was
    stored: ``source_file, action, lines, bytes, tag, error, at``.  The action is 'new', 'changed', 'unchanged',
    'withdrawn' for a file that is no longer offered and was moved to ``{root}/.withdrawn``, or 'failed', in which
    case the stored file stays.  ``lines`` and ``bytes`` (unzipped) describe the stored content.

    The rows are also added to the Parquet log at ``log_path``.  It holds the tag of each file's content, by which the next
    run tells without a download that a file is unchanged.
    """
    spark = offered.sparkSession
    ship_package(spark)
    chosen = lambda df: df.where(file_period("source_file")[0].isin(services) & file_period("source_file")[1].isin(years))
    log = spark.read.schema(SYNC_LOG).parquet(log_path) if path_exists(spark, log_path) else spark.createDataFrame([], SYNC_LOG)
    last = log.where("action != 'failed'").groupBy("source_file").agg(F.max_by(F.struct("action", "lines", "bytes", "tag"), "at").alias("last"))
    known = chosen(last.where("last.action != 'withdrawn'")).select("source_file", F.lit(True).alias("known"), "last.lines", "last.bytes", "last.tag")
    files = chosen(offered).groupBy("source_file").agg(F.min("url").alias("url")).join(known, "source_file", "full")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for file in frame.astype(object).where(frame.notna(), None).itertuples(index=False):
                place = f"{root.rstrip('/')}/{file.source_file}"
                row = {"source_file": file.source_file, "lines": file.lines, "bytes": file.bytes, "tag": file.tag, "error": None, "at": now}
                try:
                    here = exists(place)
                    if file.url is None:
                        if here:
                            set_aside(place, root)
                        row["action"] = "withdrawn"
                    elif arrived := fetch_changed(source, file.url, place, file.tag if here else None, retries):
                        tag, meter = arrived
                        row |= {"action": "changed" if here else "new", "tag": tag, "lines": meter.lines, "bytes": meter.bytes}
                    else:
                        row["action"] = "unchanged"
                except Exception as error:  # the other files go on
                    row |= {"action": "failed", "error": f"{type(error).__name__}: {error}"}
                yield pd.DataFrame([row]).astype({"lines": "Int64", "bytes": "Int64"})[SYNC_COLUMNS]

    # Stored at once, as files are fetched whenever the rows are computed.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    done = stored(files.repartition(tasks, "source_file").mapInPandas(run, SYNC_LOG))
    done.write.mode("append").parquet(log_path)
    return done
