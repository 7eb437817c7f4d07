"""The yellow-taxi trip contract: the schema bronze is conformed to, the trip key
used by deduplication and merges, and the fixed names the lake uses.

These values must match the published trip-record layout, so they are stated
here once, in contract order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 trip columns in contract order, with their types. Pickup and drop-off
# are wall-clock times without a time zone.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
]

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_COLUMNS])

# The business key of a trip, in the order the loads use it.
TRIP_KEY: list[str] = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "improvement_surcharge",
    "tolls_amount",
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "total_amount",
]

# Known drifted spellings of contract columns.
DRIFT_ALIASES: dict[str, str] = {"airport_fee": "Airport_fee"}

# Load stamp (epoch milliseconds) and lineage: the file that brought a row.
STAMP = "_timestamp"
LINEAGE_COLUMNS: list[str] = ["_file_path", "_file_modification_time"]

# Stamp of the load that replaced a stored row; NULL for current rows.
REPLACED = "_replaced_at"

# Columns of the gold trip fact, projected from silver.
FACT_COLUMNS: list[str] = [
    "VENDORID",
    "PASSENGER_COUNT",
    "TOTAL_AMOUNT",
    "TPEP_PICKUP_DATETIME",
    "TPEP_DROPOFF_DATETIME",
]

# Pickup timestamp and measures used by the three business questions.
PICKUP = "TPEP_PICKUP_DATETIME"
PASSENGERS = "PASSENGER_COUNT"
AMOUNT = "TOTAL_AMOUNT"

# Name of the landing input as the control log records it.
LANDING_INPUT_NAME = "yellow_taxi_files"

# Catalog names under which the layers are published.
PUBLISHED_TABLES: list[tuple[str, str]] = [
    ("bronze", "yellow_taxi"),
    ("silver", "yellow_taxi"),
    ("gold", "f_yellow_taxi"),
    ("gold", "d_calendar"),
]


def upper_key(keys: list[str] | None = None) -> list[str]:
    """The trip key as silver spells it (upper-cased names)."""
    return [k.upper() for k in (keys or TRIP_KEY)]
