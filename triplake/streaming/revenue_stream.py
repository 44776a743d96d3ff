"""The monthly revenue report kept current while trip rows arrive.

Both feeds are read as streams of appended files.  The aggregate keeps one
state row per (pickup zone, month, service), which is bounded by the zone and
month counts rather than by the data.  Each micro-batch rewrites the report
table from the complete aggregate, so replaying a batch after a restart
writes the same report; progress and state live in the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.operators.harmonize import harmonized_trips
from triplake.operators.revenue import monthly_revenue
from triplake.sinks.staged import discard, hidden_folder, publish
from triplake.streaming.file_ingest import ANY_AGE


def trip_streams(
    spark: SparkSession,
    yellow_dir: str,
    green_dir: str,
    yellow_schema: T.StructType,
    green_schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    def read(path: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    return harmonized_trips(read(yellow_dir, yellow_schema), read(green_dir, green_schema))


def start_revenue_stream(
    spark: SparkSession,
    yellow_dir: str,
    green_dir: str,
    yellow_schema: T.StructType,
    green_schema: T.StructType,
    report_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream; each batch replaces ``report_path`` with the report.

    A new report is written to a hidden folder first and then takes the place of the old one, so readers
    never wait for a write.  The report of an earlier run stays in a hidden folder beside it.
    """
    report = monthly_revenue(
        trip_streams(spark, yellow_dir, green_dir, yellow_schema, green_schema, max_files_per_trigger)
    )

    published = False

    def replace_report(batch: DataFrame, batch_id: int) -> None:
        nonlocal published
        staged = hidden_folder(os.path.dirname(report_path.rstrip("/")), "report")
        batch.write.parquet(staged)
        old = publish(spark, staged, report_path)
        if old and published:
            discard(spark, old)
        published = True

    writer = (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_report)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
