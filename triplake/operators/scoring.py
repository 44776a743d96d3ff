"""Apply a model to trips in Arrow batches, and list-column arithmetic.

``score_in_batches`` is the per-partition batch operator: rows travel to
Python as Arrow record batches (never one at a time), the model runs on a
pandas frame per batch, and results come back as Arrow.  Only the columns the
model and the output need are sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.functions.columns import date_of, list_sum
from triplake.session import ship_package


class LinearFareModel:
    """``predicted_fare = a + b * trip_distance``; null distance gives null."""

    def __init__(self, a: float, b: float):
        self.a = float(a)
        self.b = float(b)

    def __call__(self, batch: pd.DataFrame) -> pd.DataFrame:
        distance = batch["trip_distance"].astype("Float64")
        fare = batch["fare_amount"].astype("Float64")
        predicted = self.a + self.b * distance
        out = batch.copy()
        out["predicted_fare"] = predicted
        out["residual"] = fare - predicted
        return out


SCORE_INPUT = ["service_type", "pickup_datetime", "PULocationID", "trip_distance", "fare_amount"]


def score_in_batches(
    trips: DataFrame,
    model: Callable[[pd.DataFrame], pd.DataFrame],
    input_columns: list[str] = SCORE_INPUT,
    output_fields: list[T.StructField] | None = None,
) -> DataFrame:
    """Run ``model`` on every Arrow batch of ``trips`` with ``mapInPandas``.

    ``model`` receives a pandas frame of ``input_columns`` and returns it with
    the ``output_fields`` added.  Nullable pandas dtypes carry nulls back as
    nulls, not NaN.
    """
    output_fields = output_fields or [
        T.StructField("predicted_fare", T.DoubleType(), True),
        T.StructField("residual", T.DoubleType(), True),
    ]
    ship_package(trips.sparkSession)
    projected = trips.select(*input_columns)
    schema = T.StructType(list(projected.schema.fields) + output_fields)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield model(batch)[names]

    return projected.mapInPandas(run, schema)


def batch_fare_scoring(trips: DataFrame, a: float, b: float) -> DataFrame:
    """Score every trip with the linear fare model, batch by batch."""
    return score_in_batches(trips, LinearFareModel(a, b))


def list_column_sum(segments: DataFrame) -> DataFrame:
    """Sum of each row's increments and the calendar date of its pickup.

    Computed with the built-in ``aggregate`` higher-order function, which runs
    in the JVM; an empty list sums to 0 and a null list or element gives null.
    """
    return segments.select(
        "segment_id",
        list_sum("list_column").alias("list_sum"),
        date_of("pickup_datetime").alias("pickup_date"),
    )


def list_sum_udf():
    """The list sum as an Arrow-optimised Python UDF with a declared return
    type.  Prefer ``list_column_sum`` (built-in, JVM-side); this form is for
    logic that no built-in expresses."""
    from pyspark.sql.functions import udf

    def total(values):
        if values is None or any(v is None for v in values):
            return None
        return int(sum(values))

    return udf(total, T.IntegerType(), useArrow=True)


def fit_fare_model(trips: DataFrame, max_distance: float = 500.0) -> DataFrame:
    """Least-squares ``fare_amount = a + b * trip_distance`` for each service.

    Fitted on all trips with a positive fare and a distance above 0 and up to
    ``max_distance`` miles; ``trips`` counts them.  The sums behind the fit are
    aggregated on each task, so only a few numbers per service are shuffled.
    ``a``, ``b`` and ``r2`` are null where the distances do not differ, ``r2`` also
    where the fares do not.
    """
    used = (F.col("trip_distance") > 0) & (F.col("trip_distance") <= max_distance) & (F.col("fare_amount") > 0)
    x, y = (F.when(used, F.col(c)) for c in ("trip_distance", "fare_amount"))
    distances_differ, fares_differ = F.min(x) < F.max(x), F.min(y) < F.max(y)
    return trips.groupBy("service_type").agg(
        F.count_if(used).alias("trips"),
        F.when(distances_differ, F.regr_intercept(y, x)).alias("a"),
        F.when(distances_differ, F.regr_slope(y, x)).alias("b"),
        F.when(distances_differ & fares_differ, F.regr_r2(y, x)).alias("r2"),
    )
