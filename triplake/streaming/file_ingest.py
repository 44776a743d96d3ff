"""Ingest monthly trip CSV files as they land in a folder.

A stream over the landing folder tells which files are new (the checkpoint records
those seen, however old they are).  Each is read once, bound by its own header, staged,
and then moved into its period under a name of its own:

    {lake}/year=2021/month=3/{file name}-{hash of its path}.00000.parquet

A batch that runs again after a restart replaces just what came of its own files, so no row is
lost or doubled.  Files may be archived once they are read, a period may get more files
at any time, and batch loads can replace periods of the same lake.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.functions.columns import period_from_source_file
from triplake.schemas import ServiceSpec
from triplake.sinks.staged import discard, hidden_folder, publish_files, unsorted_writes
from triplake.sources.csv import as_paths, read_trip_csv

#: Spark skips files that are much older than the newest one unless told otherwise.
ANY_AGE = "36500d"
#: File names state their month like ``yellow_tripdata_2021-03.csv.gz``.
MONTHLY = re.compile(r"_tripdata_\d{4}[-_]\d{2}[^/]*$")
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def start_file_ingest(
    spark: SparkSession,
    watch_dir: str,
    lake_root: str,
    checkpoint: str,
    spec: ServiceSpec,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream.  With ``available_now`` it processes every
    file present and stops; otherwise it keeps watching.

    A malformed value, or a file whose name states no month, stops the stream with an
    error, and nothing of its batch is written; it is tried again at the next start.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        files = [r["path"] for r in batch.collect()]
        nameless = [path for path in files if not MONTHLY.search(path)]
        if nameless:
            raise ValueError(f"no month in the name of {', '.join(sorted(nameless))}")
        if files:
            year, month = period_from_source_file(F.regexp_extract("_file", r"[^/]+$", 0))
            landed = F.concat(F.regexp_extract("_file", r"[^/]+$", 0), F.lit("-"), F.hex(F.xxhash64("_file"))).alias("landed")
            rows = read_trip_csv(batch.sparkSession, as_paths(files), spec)
            staging = hidden_folder(lake_root, "staged")
            try:
                with unsorted_writes(batch.sparkSession):
                    rows.select(*spec.column_names, year.alias("year"), month.alias("month"), landed).write.partitionBy("year", "month", "landed").parquet(staging)
                publish_files(spark, staging, ["year", "month"], lake_root)
            finally:
                discard(spark, staging)

    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only paths are selected, so the files' bytes are not read here.
    writer = reader.load(watch_dir).select("path").writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
