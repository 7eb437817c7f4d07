-- Rows and NULL counts per contract column over both conformed landing formats.
WITH conformed AS (
SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime AS tpep_pickup_datetime, tpep_dropoff_datetime AS tpep_dropoff_datetime, CASE WHEN isnan(passenger_count) THEN NULL ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count, CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance, CASE WHEN isnan(RatecodeID) THEN NULL ELSE TRY_CAST(trunc(RatecodeID) AS INTEGER) END AS RatecodeID, store_and_fwd_flag AS store_and_fwd_flag, TRY_CAST(PULocationID AS INTEGER) AS PULocationID, TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID, TRY_CAST(payment_type AS INTEGER) AS payment_type, CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount, CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra, CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax, CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount, CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount, CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount, CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge, CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS Airport_fee FROM landing_trips
UNION ALL
SELECT VendorID AS VendorID, tpep_pickup_datetime AS tpep_pickup_datetime, tpep_dropoff_datetime AS tpep_dropoff_datetime, TRY_CAST(passenger_count AS INTEGER) AS passenger_count, CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance, TRY_CAST(RatecodeID AS INTEGER) AS RatecodeID, store_and_fwd_flag AS store_and_fwd_flag, PULocationID AS PULocationID, DOLocationID AS DOLocationID, TRY_CAST(payment_type AS INTEGER) AS payment_type, CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount, CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra, CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax, CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount, CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount, CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount, CASE WHEN isnan(TRY_CAST(regexp_replace(congestion_surcharge, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(congestion_surcharge, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS congestion_surcharge, CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS Airport_fee FROM landing_trips_drift
)
SELECT 'VendorID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE VendorID IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'tpep_pickup_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'tpep_dropoff_datetime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'passenger_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE passenger_count IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'trip_distance' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trip_distance IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'RatecodeID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE RatecodeID IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'store_and_fwd_flag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'PULocationID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE PULocationID IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'DOLocationID' AS column_name, count(*) AS rows, count(*) FILTER (WHERE DOLocationID IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'payment_type' AS column_name, count(*) AS rows, count(*) FILTER (WHERE payment_type IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'fare_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fare_amount IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'extra' AS column_name, count(*) AS rows, count(*) FILTER (WHERE extra IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'mta_tax' AS column_name, count(*) AS rows, count(*) FILTER (WHERE mta_tax IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'tip_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tip_amount IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'tolls_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tolls_amount IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'improvement_surcharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE improvement_surcharge IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'total_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_amount IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'congestion_surcharge' AS column_name, count(*) AS rows, count(*) FILTER (WHERE congestion_surcharge IS NULL) AS nulls FROM conformed
UNION ALL
SELECT 'Airport_fee' AS column_name, count(*) AS rows, count(*) FILTER (WHERE Airport_fee IS NULL) AS nulls FROM conformed
