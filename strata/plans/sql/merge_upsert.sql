-- Silver after a null-safe upsert of bronze's latest batch; matched rows keep their stamp.
WITH b AS (
  SELECT * FROM bronze_trips WHERE _timestamp = (SELECT max(_timestamp) FROM bronze_trips)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, improvement_surcharge + 0.0, tolls_amount + 0.0, passenger_count, trip_distance + 0.0, PULocationID, total_amount + 0.0 ORDER BY _file_path DESC NULLS LAST, VendorID DESC NULLS LAST, tpep_pickup_datetime DESC NULLS LAST, tpep_dropoff_datetime DESC NULLS LAST, passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST, RatecodeID DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST, PULocationID DESC NULLS LAST, DOLocationID DESC NULLS LAST, payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST, total_amount DESC NULLS LAST, congestion_surcharge DESC NULLS LAST, Airport_fee DESC NULLS LAST, _timestamp DESC NULLS LAST, _file_modification_time DESC NULLS LAST) AS __rn FROM b
), s AS (
  SELECT VendorID AS VENDORID, tpep_pickup_datetime AS TPEP_PICKUP_DATETIME, tpep_dropoff_datetime AS TPEP_DROPOFF_DATETIME, passenger_count AS PASSENGER_COUNT, trip_distance AS TRIP_DISTANCE, RatecodeID AS RATECODEID, store_and_fwd_flag AS STORE_AND_FWD_FLAG, PULocationID AS PULOCATIONID, DOLocationID AS DOLOCATIONID, payment_type AS PAYMENT_TYPE, fare_amount AS FARE_AMOUNT, extra AS EXTRA, mta_tax AS MTA_TAX, tip_amount AS TIP_AMOUNT, tolls_amount AS TOLLS_AMOUNT, improvement_surcharge AS IMPROVEMENT_SURCHARGE, total_amount AS TOTAL_AMOUNT, congestion_surcharge AS CONGESTION_SURCHARGE, Airport_fee AS AIRPORT_FEE, _timestamp AS _TIMESTAMP, 1 AS __hit FROM ranked WHERE __rn = 1
)
SELECT CASE WHEN s.__hit IS NULL THEN t.VENDORID ELSE s.VENDORID END AS VENDORID, CASE WHEN s.__hit IS NULL THEN t.TPEP_PICKUP_DATETIME ELSE s.TPEP_PICKUP_DATETIME END AS TPEP_PICKUP_DATETIME, CASE WHEN s.__hit IS NULL THEN t.TPEP_DROPOFF_DATETIME ELSE s.TPEP_DROPOFF_DATETIME END AS TPEP_DROPOFF_DATETIME, CASE WHEN s.__hit IS NULL THEN t.PASSENGER_COUNT ELSE s.PASSENGER_COUNT END AS PASSENGER_COUNT, CASE WHEN s.__hit IS NULL THEN t.TRIP_DISTANCE ELSE s.TRIP_DISTANCE END AS TRIP_DISTANCE, CASE WHEN s.__hit IS NULL THEN t.RATECODEID ELSE s.RATECODEID END AS RATECODEID, CASE WHEN s.__hit IS NULL THEN t.STORE_AND_FWD_FLAG ELSE s.STORE_AND_FWD_FLAG END AS STORE_AND_FWD_FLAG, CASE WHEN s.__hit IS NULL THEN t.PULOCATIONID ELSE s.PULOCATIONID END AS PULOCATIONID, CASE WHEN s.__hit IS NULL THEN t.DOLOCATIONID ELSE s.DOLOCATIONID END AS DOLOCATIONID, CASE WHEN s.__hit IS NULL THEN t.PAYMENT_TYPE ELSE s.PAYMENT_TYPE END AS PAYMENT_TYPE, CASE WHEN s.__hit IS NULL THEN t.FARE_AMOUNT ELSE s.FARE_AMOUNT END AS FARE_AMOUNT, CASE WHEN s.__hit IS NULL THEN t.EXTRA ELSE s.EXTRA END AS EXTRA, CASE WHEN s.__hit IS NULL THEN t.MTA_TAX ELSE s.MTA_TAX END AS MTA_TAX, CASE WHEN s.__hit IS NULL THEN t.TIP_AMOUNT ELSE s.TIP_AMOUNT END AS TIP_AMOUNT, CASE WHEN s.__hit IS NULL THEN t.TOLLS_AMOUNT ELSE s.TOLLS_AMOUNT END AS TOLLS_AMOUNT, CASE WHEN s.__hit IS NULL THEN t.IMPROVEMENT_SURCHARGE ELSE s.IMPROVEMENT_SURCHARGE END AS IMPROVEMENT_SURCHARGE, CASE WHEN s.__hit IS NULL THEN t.TOTAL_AMOUNT ELSE s.TOTAL_AMOUNT END AS TOTAL_AMOUNT, CASE WHEN s.__hit IS NULL THEN t.CONGESTION_SURCHARGE ELSE s.CONGESTION_SURCHARGE END AS CONGESTION_SURCHARGE, CASE WHEN s.__hit IS NULL THEN t.AIRPORT_FEE ELSE s.AIRPORT_FEE END AS AIRPORT_FEE, t._timestamp FROM silver_trips t LEFT JOIN s ON t.VENDORID IS NOT DISTINCT FROM s.VENDORID AND t.TPEP_PICKUP_DATETIME IS NOT DISTINCT FROM s.TPEP_PICKUP_DATETIME AND t.TPEP_DROPOFF_DATETIME IS NOT DISTINCT FROM s.TPEP_DROPOFF_DATETIME AND t.IMPROVEMENT_SURCHARGE IS NOT DISTINCT FROM s.IMPROVEMENT_SURCHARGE AND t.TOLLS_AMOUNT IS NOT DISTINCT FROM s.TOLLS_AMOUNT AND t.PASSENGER_COUNT IS NOT DISTINCT FROM s.PASSENGER_COUNT AND t.TRIP_DISTANCE IS NOT DISTINCT FROM s.TRIP_DISTANCE AND t.PULOCATIONID IS NOT DISTINCT FROM s.PULOCATIONID AND t.TOTAL_AMOUNT IS NOT DISTINCT FROM s.TOTAL_AMOUNT
UNION ALL
SELECT s.VENDORID, s.TPEP_PICKUP_DATETIME, s.TPEP_DROPOFF_DATETIME, s.PASSENGER_COUNT, s.TRIP_DISTANCE, s.RATECODEID, s.STORE_AND_FWD_FLAG, s.PULOCATIONID, s.DOLOCATIONID, s.PAYMENT_TYPE, s.FARE_AMOUNT, s.EXTRA, s.MTA_TAX, s.TIP_AMOUNT, s.TOLLS_AMOUNT, s.IMPROVEMENT_SURCHARGE, s.TOTAL_AMOUNT, s.CONGESTION_SURCHARGE, s.AIRPORT_FEE, s._TIMESTAMP AS _timestamp FROM s
WHERE NOT EXISTS (SELECT 1 FROM silver_trips t2 WHERE t2.VENDORID IS NOT DISTINCT FROM s.VENDORID AND t2.TPEP_PICKUP_DATETIME IS NOT DISTINCT FROM s.TPEP_PICKUP_DATETIME AND t2.TPEP_DROPOFF_DATETIME IS NOT DISTINCT FROM s.TPEP_DROPOFF_DATETIME AND t2.IMPROVEMENT_SURCHARGE IS NOT DISTINCT FROM s.IMPROVEMENT_SURCHARGE AND t2.TOLLS_AMOUNT IS NOT DISTINCT FROM s.TOLLS_AMOUNT AND t2.PASSENGER_COUNT IS NOT DISTINCT FROM s.PASSENGER_COUNT AND t2.TRIP_DISTANCE IS NOT DISTINCT FROM s.TRIP_DISTANCE AND t2.PULOCATIONID IS NOT DISTINCT FROM s.PULOCATIONID AND t2.TOTAL_AMOUNT IS NOT DISTINCT FROM s.TOTAL_AMOUNT)
