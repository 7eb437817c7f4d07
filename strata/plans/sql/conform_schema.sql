-- The second landing format conformed to the 19 contract columns in contract order.
SELECT VendorID AS VendorID, tpep_pickup_datetime AS tpep_pickup_datetime, tpep_dropoff_datetime AS tpep_dropoff_datetime, TRY_CAST(passenger_count AS INTEGER) AS passenger_count, CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance, TRY_CAST(RatecodeID AS INTEGER) AS RatecodeID, store_and_fwd_flag AS store_and_fwd_flag, PULocationID AS PULocationID, DOLocationID AS DOLocationID, TRY_CAST(payment_type AS INTEGER) AS payment_type, CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount, CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra, CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax, CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount, CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount, CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount, CASE WHEN isnan(TRY_CAST(regexp_replace(congestion_surcharge, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(congestion_surcharge, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS congestion_surcharge, CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END AS Airport_fee FROM landing_trips_drift
