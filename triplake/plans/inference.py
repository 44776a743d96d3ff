"""Convert raw CSV files to Parquet with column types inferred per file.

Each file's types come from its own values (a month whose congestion column is
empty keeps it as text, a month written with ``1.0`` integers gets doubles).  One
job infers the types of all files: every value tells the narrowest type that
holds it, and an aggregate merges these per file and column.  Files that agree in
columns and types are then converted by one job together, and a few such jobs run side by side.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.session import stored
from triplake.sinks.staged import discard, hidden_folder, publish, unsorted_writes
from triplake.sources.csv import as_paths, cast_by_name, files_by_header, read_csv_text
from triplake.sources.rawcsv import parse_timestamp_text

#: Types from narrow to wide, each with a bit of its own.
INT, BIGINT, DOUBLE, TIMESTAMP, STRING = (1 << k for k in range(5))
#: Conversions that run at a time.  Each reads a gzip file with one task, so one alone would leave most cores idle.
SIDE_BY_SIDE = 8


def parquet_name(source_file: str) -> str:
    name = os.path.basename(source_file)
    for suffix in (".gz", ".csv"):
        if name.endswith(suffix):
            name = name[: -len(suffix)]
    return name + ".parquet"


def narrowest(value: Column) -> Column:
    """The bit of the narrowest type that holds a text; null for null."""
    whole = value.rlike(r"^[+-]?\d+$")
    return (
        F.when(value.isNull(), None)
        .when(whole & value.try_cast("int").isNotNull(), INT)
        .when(whole & value.try_cast("bigint").isNotNull(), BIGINT)
        .when(parse_timestamp_text(value).isNotNull(), TIMESTAMP)  # before double, as a cast that fails is slow
        .when(value.try_cast("double").isNotNull(), DOUBLE)
        .otherwise(STRING)
    )


def merged_type(bits: Column) -> Column:
    """The type that holds all values whose bits these are; text if there are none."""
    has = lambda kinds: bits.bitwiseAND(F.lit(kinds)) != 0
    mixed = has(TIMESTAMP) & has(INT | BIGINT | DOUBLE)
    return (
        F.when(F.coalesce(bits, F.lit(0)) == 0, "string").when(has(STRING) | mixed, "string").when(has(TIMESTAMP), "timestamp_ntz")
        .when(has(DOUBLE), "double").when(has(BIGINT), "bigint").otherwise("int")
    )


def types_by_file(text: DataFrame) -> DataFrame:
    """``(file, columns, types, rows)`` of each file of an all-text scan."""
    names = text.columns
    places = [f"c{k}" for k in range(len(names))]
    # One expression for all values of a line: one per column would make code too long for the JVM to compile.
    values = text.toDF(*places).select(F.array(*places).alias("values"), F.col("_metadata.file_path").alias("file"))
    kinds = values.select("file", F.transform("values", narrowest).alias("kinds"))
    found = kinds.groupBy("file").agg(F.count("*").alias("rows"), F.array(*(F.bit_or(F.get("kinds", F.lit(k))) for k in range(len(names)))).alias("kinds"))
    return found.select("file", F.array(*map(F.lit, names)).alias("columns"), F.transform("kinds", merged_type).alias("types"), "rows")


def inferred_types(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``(file, columns, types, rows)`` of every CSV file with data lines, inferred in one job."""
    parts = [types_by_file(read_csv_text(spark, files)) for files in files_by_header(spark, paths)]
    if not parts:
        return spark.createDataFrame([], "file string, columns array<string>, types array<string>, rows long")
    return stored(reduce(DataFrame.unionByName, parts))


def infer_and_convert(spark: SparkSession, files: list[str], output_root: str) -> DataFrame:
    """Convert every file to ``{output_root}/{its name}.parquet``, in place of an earlier one.

    Returns one audit row per (file, column) with the inferred type and the file's row
    count.  Files without data lines are left out.
    """
    found = inferred_types(spark, files)
    alike = found.groupBy("columns", "types").agg(F.collect_list("file").alias("files")).collect()

    def convert(group: Row) -> None:
        schema = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in zip(group["columns"], group["types"])])
        text = read_csv_text(spark, as_paths(group["files"])).select("*", F.col("_metadata.file_path").alias("_file"))
        typed, _ = cast_by_name(text, schema)
        staging = hidden_folder(output_root, "staged")
        try:
            number = F.array_position(F.array(*map(F.lit, group["files"])), F.col("_file")).alias("_number")
            typed.select(*schema.names, number).write.partitionBy("_number").parquet(staging)
            for place, name in enumerate(group["files"], 1):
                publish(spark, f"{staging}/_number={place}", f"{output_root.rstrip('/')}/{parquet_name(name)}")
        finally:
            discard(spark, staging)

    with unsorted_writes(spark), ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        list(pool.map(convert, alike))
    outputs = spark.createDataFrame([(name, f"{output_root.rstrip('/')}/{parquet_name(name)}") for group in alike for name in group["files"]], "source_file string, output string")
    audit = found.select(F.col("file").alias("source_file"), "rows", F.posexplode(F.arrays_zip("columns", "types")).alias("place", "c"))
    return audit.join(F.broadcast(outputs), "source_file").select(
        "source_file", "output", (F.col("place") + 1).alias("position"), F.col("c.columns").alias("column_name"), F.col("c.types").alias("data_type"), F.col("rows").alias("row_count")
    )
