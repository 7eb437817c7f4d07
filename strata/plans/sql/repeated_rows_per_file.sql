-- Per raw landing file: rows, exact repeated rows and repeated trip keys.
WITH t AS (
  SELECT source_file, count(*) AS rows,
         count(*) - count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
                   store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
                   tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee)) AS repeated_rows,
         count(*) - count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, improvement_surcharge, tolls_amount,
                   passenger_count, trip_distance, PULocationID, total_amount)) AS repeated_keys
  FROM landing_trips GROUP BY source_file
  UNION ALL
  SELECT source_file, count(*),
         count(*) - count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
                   store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
                   tolls_amount, improvement_surcharge, total_amount, airport_fee, congestion_surcharge, cbd_congestion_fee)),
         count(*) - count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, improvement_surcharge, tolls_amount,
                   passenger_count, trip_distance, PULocationID, total_amount))
  FROM landing_trips_drift GROUP BY source_file
)
SELECT source_file, CAST(rows AS BIGINT) AS rows, CAST(repeated_rows AS BIGINT) AS repeated_rows,
       CAST(repeated_keys AS BIGINT) AS repeated_keys
FROM t
