"""Per-service column names and declared types.

Each taxi service publishes the same trip facts under slightly different names
and types: yellow uses ``tpep_`` timestamps and stores passenger counts as
doubles, green uses ``lpep_`` timestamps, integer counts and a different column
order.  A ``ServiceSpec`` records those differences so that no job assumes one
service's names for another.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The harmonised trip schema shared by yellow and green, in report order.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("store_and_fwd_flag", T.StringType()),
    ("RatecodeID", T.DoubleType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("congestion_surcharge", T.DoubleType()),
]
TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

# Money columns summed by the revenue reports, in report order.
MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

# Columns that hold whole numbers in every feed (a CSV "1.0" reads as 1).
WHOLE_NUMBER_COLUMNS = {
    "VendorID",
    "RatecodeID",
    "passenger_count",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "trip_type",
    "SR_Flag",
}

TEXT_COLUMNS = {
    "store_and_fwd_flag",
    "hvfhs_license_num",
    "dispatching_base_num",
    "Affiliated_base_number",
    "source_file",
}


@dataclass(frozen=True)
class ServiceSpec:
    """Names and published types of one trip feed."""

    name: str
    pickup: str
    dropoff: str
    columns: list[tuple[str, T.DataType]] = field(default_factory=list)

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def timestamp_columns(self) -> list[str]:
        return [self.pickup, self.dropoff]

    def struct(self, with_source_file: bool = True) -> T.StructType:
        cols = self.columns if with_source_file else [c for c in self.columns if c[0] != "source_file"]
        return T.StructType([T.StructField(n, t, True) for n, t in cols])

    def renames(self) -> dict[str, str]:
        """Mapping of this feed's timestamp names to the harmonised names."""
        return {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}


_I, _D, _S, _TS = T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()

# Published column order of each feed, as the monthly files list them.
YELLOW = ServiceSpec(
    "yellow",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    [
        ("VendorID", _I),
        ("tpep_pickup_datetime", _TS),
        ("tpep_dropoff_datetime", _TS),
        ("passenger_count", _D),
        ("trip_distance", _D),
        ("RatecodeID", _D),
        ("store_and_fwd_flag", _S),
        ("PULocationID", _I),
        ("DOLocationID", _I),
        ("payment_type", _I),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("congestion_surcharge", _D),
        ("airport_fee", _D),
        ("source_file", _S),
    ],
)

GREEN = ServiceSpec(
    "green",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    [
        ("VendorID", _I),
        ("lpep_pickup_datetime", _TS),
        ("lpep_dropoff_datetime", _TS),
        ("store_and_fwd_flag", _S),
        ("PULocationID", _I),
        ("DOLocationID", _I),
        ("RatecodeID", _I),
        ("passenger_count", _I),
        ("trip_distance", _D),
        ("payment_type", _I),
        ("fare_amount", _D),
        ("extra", _D),
        ("mta_tax", _D),
        ("tip_amount", _D),
        ("tolls_amount", _D),
        ("ehail_fee", _D),
        ("improvement_surcharge", _D),
        ("total_amount", _D),
        ("trip_type", _I),
        ("congestion_surcharge", _D),
        ("source_file", _S),
    ],
)

FHVHV = ServiceSpec(
    "fhvhv",
    "pickup_datetime",
    "dropoff_datetime",
    [
        ("hvfhs_license_num", _S),
        ("dispatching_base_num", _S),
        ("pickup_datetime", _TS),
        ("dropoff_datetime", _TS),
        ("PULocationID", _I),
        ("DOLocationID", _I),
        ("SR_Flag", _I),
        ("Affiliated_base_number", _S),
        ("source_file", _S),
    ],
)

SERVICES: dict[str, ServiceSpec] = {s.name: s for s in (YELLOW, GREEN, FHVHV)}

# Expected header of the raw monthly CSV files, per taxi service.
RAW_HEADERS: dict[str, list[str]] = {
    "yellow": [
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
        "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
        "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    ],
    "green": [
        "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
        "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
        "improvement_surcharge", "total_amount", "payment_type", "trip_type",
        "congestion_surcharge",
    ],
}


def raw_declared_type(column: str) -> T.DataType:
    """Declared type of a raw CSV column: whole numbers are int, timestamps
    zone-less, flags text and every other field a double."""
    if column.endswith("pickup_datetime") or column.endswith("dropoff_datetime"):
        return _TS
    if column in WHOLE_NUMBER_COLUMNS:
        return _I
    if column in TEXT_COLUMNS:
        return _S
    return _D


# Columns of the raw taxi files bound by the declared schema, both services.
RAW_TAXI_COLUMNS: list[str] = list(dict.fromkeys(RAW_HEADERS["yellow"] + RAW_HEADERS["green"]))

ZONES = T.StructType(
    [
        T.StructField("LocationID", _I, True),
        T.StructField("Borough", _S, True),
        T.StructField("Zone", _S, True),
        T.StructField("service_zone", _S, True),
    ]
)

ZONE_COLUMN_NAMES = ["LocationID", "Borough", "Zone", "service_zone"]


def service_for_columns(columns: list[str]) -> ServiceSpec:
    """Pick the spec whose timestamp names appear in ``columns``."""
    for spec in SERVICES.values():
        if spec.pickup in columns and spec.dropoff in columns:
            return spec
    raise ValueError(f"no service spec matches columns {columns}")
