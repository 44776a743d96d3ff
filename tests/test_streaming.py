"""Structured Streaming jobs: files land in waves, the stream is restarted,
and nothing is lost or counted twice."""

from __future__ import annotations

import gzip
import os
from collections import Counter

from compare import rows_of
from triplake.operators.harmonize import harmonized_trips
from triplake.operators.revenue import monthly_revenue
from triplake.schemas import YELLOW
from triplake.sources.tables import read_table
from triplake.streaming.file_ingest import start_file_ingest
from triplake.streaming.revenue_stream import start_revenue_stream


def _yellow_csv(path: str, month: int, n: int) -> None:
    # Made-up trips for the test.
    with gzip.open(path, "wt") as f:
        f.write(",".join(YELLOW.column_names) + "\n")
        for i in range(n):
            values = {c: "" for c in YELLOW.column_names}
            values.update({"VendorID": "1", "tpep_pickup_datetime": f"2021-{month:02d}-0{1 + i % 9} 10:00:00",
                           "tpep_dropoff_datetime": f"2021-{month:02d}-0{1 + i % 9} 10:30:00", "PULocationID": "5",
                           "DOLocationID": "6", "fare_amount": f"{i}.25", "source_file": f"yellow_tripdata_2021-{month:02d}.parquet"})
            f.write(",".join(values[c] for c in YELLOW.column_names) + "\n")


def test_file_ingest_exactly_once_across_restarts(spark, tmp_root):
    root = os.path.join(tmp_root, "ingest_stream")
    watch, lake, checkpoint = f"{root}/landing", f"{root}/lake", f"{root}/checkpoint"
    staged = f"{root}/staged"
    os.makedirs(watch, exist_ok=True)
    os.makedirs(staged, exist_ok=True)
    sizes = {3: 11, 1: 4, 2: 0, 4: 9}
    for month, n in sizes.items():
        _yellow_csv(f"{staged}/yellow_tripdata_2021-{month:02d}.csv.gz", month, n)
    for wave in ([3, 1], [2], [4], []):
        for month in wave:
            name = f"yellow_tripdata_2021-{month:02d}.csv.gz"
            os.rename(f"{staged}/{name}", f"{watch}/{name}")
        start_file_ingest(spark, watch, lake, checkpoint, YELLOW).awaitTermination()
    rows = spark.read.parquet(lake)
    assert rows.count() == sum(sizes.values())
    per_month = Counter(r.month for r in rows.select("month").collect())
    assert per_month == Counter({m: n for m, n in sizes.items() if n})
    assert dict(rows.dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"


def test_revenue_stream_matches_batch_report(spark, data_root, tmp_root):
    d = os.path.join(data_root, "sf0.001")
    root = os.path.join(tmp_root, "revenue_stream")
    yellow, green = read_table(spark, d, "yellow_trips"), read_table(spark, d, "green_trips")
    for name, df in (("yellow", yellow), ("green", green)):
        df.repartition(3).write.parquet(f"{root}/in/{name}")
    for _ in range(2):
        start_revenue_stream(spark, f"{root}/in/yellow", f"{root}/in/green", yellow.schema, green.schema,
                             f"{root}/report", f"{root}/checkpoint", max_files_per_trigger=1).awaitTermination()
    # Sums of doubles differ in the last digits with the order of the rows.
    streamed = rows_of(spark.read.parquet(f"{root}/report").collect(), digits=10)
    batch = rows_of(monthly_revenue(harmonized_trips(yellow, green)).collect(), digits=10)
    assert streamed == batch
