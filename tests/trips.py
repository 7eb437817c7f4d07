"""Small trip rows built by the tests, in both landing formats.

Every value here is made up for the tests; the rows include the odd cases the
jobs must survive: NULL key parts, exact repeats, a key repeated with other
values, blank and padded flags, signed zeros and unparseable numbers.
"""

from __future__ import annotations

import datetime as dt

FORMAT1 = ("VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
           "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
           "PULocationID bigint, DOLocationID bigint, payment_type bigint, fare_amount double, extra double, "
           "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
           "total_amount double, congestion_surcharge double, Airport_fee double, source_file string")
FORMAT2 = ("VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
           "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, "
           "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
           "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
           "total_amount double, airport_fee double, congestion_surcharge string, cbd_congestion_fee double, "
           "source_file string")


def t(day: int, hour: int, minute: int = 0, month: int = 1, year: int = 2023) -> dt.datetime:
    return dt.datetime(year, month, day, hour, minute)


def f1(vendor, pickup, pax, total, file, flag="N", tolls=0.0, fare=10.0):
    return (vendor, pickup, pickup + dt.timedelta(minutes=12), pax, 1.5, 1.0, flag, 161, 236, 1,
            fare, 0.5, 0.5, 1.0, tolls, 1.0, total, 2.5, 0.0, file)


def f2(vendor, pickup, pax, total, file, congestion="2.5", tolls=0.0, fare=10.0):
    return (vendor, pickup, pickup + dt.timedelta(minutes=12), pax, 1.5, 1, "N", 161, 236, 1,
            fare, 0.5, 0.5, 1.0, tolls, 1.0, total, 0.0, congestion, 0.75, file)


JAN = "/lake/landing/yellow_taxi_files/yellow_tripdata_2023-01_00000.parquet"
FEB = "/lake/landing/yellow_taxi_files/yellow_tripdata_2023-02_00000.parquet"
MAR = "/lake/landing/yellow_taxi_files/yellow_tripdata_2023-03_00000.parquet"
JAN_LATE = "/lake/landing/yellow_taxi_files/yellow_tripdata_2023-01_00000_late.parquet"

ROWS1 = [
    f1(1, t(1, 10), 1.0, 20.0, JAN),
    f1(1, t(1, 10), 1.0, 20.0, JAN),                     # exact repeat
    f1(2, t(1, 11), 2.0, 30.0, JAN, flag=""),            # blank flag
    f1(None, t(2, 9), 1.0, 15.0, JAN, flag=" "),         # NULL vendor, padded flag
    f1(2, t(3, 8), float("nan"), 12.0, JAN),             # NaN passengers
    f1(2, t(31, 23, 50), 1.0, 9.0, FEB),                 # late row in February's file
    f1(1, t(5, 7, month=2), 3.0, 40.0, FEB, tolls=-0.0),  # signed zero in the key
    f1(1, t(5, 7, month=2), 3.0, 40.0, FEB, tolls=0.0, fare=11.0),  # same key, other values
    f1(2, t(9, 12, year=2008), 1.0, 7.0, FEB),           # stray year
]
ROWS2 = [
    f2(1, t(6, 6, month=3), 2, 25.0, MAR, congestion=" 2.50 "),
    f2(1, t(6, 7, month=3), 3000000000, 26.0, MAR, congestion="N/A"),
    f2(1, t(1, 10), 1, 20.0, JAN_LATE, congestion=""),  # late re-send of a January trip
]
LISTING = [
    (1, JAN, "yellow_tripdata_2023-01_00000.parquet", "2023-01", 100, dt.datetime(2023, 6, 1, 6)),
    (2, FEB, "yellow_tripdata_2023-02_00000.parquet", "2023-02", 100, dt.datetime(2023, 6, 1, 7)),
    (3, MAR, "yellow_tripdata_2023-03_00000.parquet", "2023-03", 100, dt.datetime(2023, 6, 1, 8)),
    (4, JAN_LATE, "yellow_tripdata_2023-01_00000_late.parquet", "2023-01", 100, dt.datetime(2023, 6, 6, 6)),
    (5, "/lake/landing/yellow_taxi_files/_SUCCESS", "_SUCCESS", None, 0, dt.datetime(2023, 6, 1, 9)),
]
LISTING_SCHEMA = "file_id bigint, path string, file_name string, period string, size_bytes bigint, modified_at timestamp_ntz"


def landed(spark, rows1=ROWS1, rows2=ROWS2):
    return [spark.createDataFrame(rows1, FORMAT1), spark.createDataFrame(rows2, FORMAT2)]


def listing(spark):
    return spark.createDataFrame(LISTING, LISTING_SCHEMA)
