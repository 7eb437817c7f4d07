-- The first landing format with each contract column cast to its contract type.
SELECT TRY_CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime AS tpep_pickup_datetime, tpep_dropoff_datetime AS tpep_dropoff_datetime, CASE WHEN isnan(passenger_count) THEN NULL ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count, CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS trip_distance, CASE WHEN isnan(RatecodeID) THEN NULL ELSE TRY_CAST(trunc(RatecodeID) AS INTEGER) END AS RatecodeID, store_and_fwd_flag AS store_and_fwd_flag, TRY_CAST(PULocationID AS INTEGER) AS PULocationID, TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID, TRY_CAST(payment_type AS INTEGER) AS payment_type, CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount, CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra, CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax, CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount, CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount, CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge, CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount, CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge, CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS Airport_fee, source_file FROM landing_trips
