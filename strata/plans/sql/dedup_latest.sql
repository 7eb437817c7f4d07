-- Landing rows, one per trip key: the latest listed file's row, ties to the greatest file then values.
WITH r AS (
  SELECT t.*, l.modified_at AS __m FROM landing_trips t LEFT JOIN landing_files l ON t.source_file = l.path
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, improvement_surcharge + 0.0, tolls_amount + 0.0, passenger_count + 0.0, trip_distance + 0.0, PULocationID, total_amount + 0.0
    ORDER BY __m DESC NULLS LAST, source_file DESC NULLS LAST, VendorID DESC NULLS LAST, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST, RatecodeID DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST, PULocationID DESC NULLS LAST, DOLocationID DESC NULLS LAST, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST, congestion_surcharge DESC NULLS LAST, Airport_fee DESC NULLS LAST) AS __rn
  FROM r
)
SELECT * EXCLUDE (__m, __rn) FROM ranked WHERE __rn = 1
