-- Values that conformance turned to NULL, counted per file, contract column and raw value.
SELECT source_file, column_name, raw_value, count(*) AS rows FROM (
SELECT source_file, 'VendorID' AS column_name, CAST(VendorID AS VARCHAR) AS raw_value FROM landing_trips WHERE VendorID IS NOT NULL AND (TRY_CAST(VendorID AS INTEGER)) IS NULL
UNION ALL
SELECT source_file, 'passenger_count' AS column_name, CASE WHEN lower(CAST(passenger_count AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(passenger_count AS VARCHAR) END AS raw_value FROM landing_trips WHERE passenger_count IS NOT NULL AND (CASE WHEN isnan(passenger_count) THEN NULL ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, 'trip_distance' AS column_name, CASE WHEN lower(CAST(trip_distance AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(trip_distance AS VARCHAR) END AS raw_value FROM landing_trips WHERE trip_distance IS NOT NULL AND (CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) IS NULL
UNION ALL
SELECT source_file, 'RatecodeID' AS column_name, CASE WHEN lower(CAST(RatecodeID AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(RatecodeID AS VARCHAR) END AS raw_value FROM landing_trips WHERE RatecodeID IS NOT NULL AND (CASE WHEN isnan(RatecodeID) THEN NULL ELSE TRY_CAST(trunc(RatecodeID) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, 'PULocationID' AS column_name, CAST(PULocationID AS VARCHAR) AS raw_value FROM landing_trips WHERE PULocationID IS NOT NULL AND (TRY_CAST(PULocationID AS INTEGER)) IS NULL
UNION ALL
SELECT source_file, 'DOLocationID' AS column_name, CAST(DOLocationID AS VARCHAR) AS raw_value FROM landing_trips WHERE DOLocationID IS NOT NULL AND (TRY_CAST(DOLocationID AS INTEGER)) IS NULL
UNION ALL
SELECT source_file, 'payment_type' AS column_name, CAST(payment_type AS VARCHAR) AS raw_value FROM landing_trips WHERE payment_type IS NOT NULL AND (TRY_CAST(payment_type AS INTEGER)) IS NULL
UNION ALL
SELECT source_file, 'fare_amount' AS column_name, CASE WHEN lower(CAST(fare_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(fare_amount AS VARCHAR) END AS raw_value FROM landing_trips WHERE fare_amount IS NOT NULL AND (CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) IS NULL
UNION ALL
SELECT source_file, 'extra' AS column_name, CASE WHEN lower(CAST(extra AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(extra AS VARCHAR) END AS raw_value FROM landing_trips WHERE extra IS NOT NULL AND (CASE WHEN isnan(extra) THEN NULL ELSE extra END) IS NULL
UNION ALL
SELECT source_file, 'mta_tax' AS column_name, CASE WHEN lower(CAST(mta_tax AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(mta_tax AS VARCHAR) END AS raw_value FROM landing_trips WHERE mta_tax IS NOT NULL AND (CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END) IS NULL
UNION ALL
SELECT source_file, 'tip_amount' AS column_name, CASE WHEN lower(CAST(tip_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(tip_amount AS VARCHAR) END AS raw_value FROM landing_trips WHERE tip_amount IS NOT NULL AND (CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END) IS NULL
UNION ALL
SELECT source_file, 'tolls_amount' AS column_name, CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(tolls_amount AS VARCHAR) END AS raw_value FROM landing_trips WHERE tolls_amount IS NOT NULL AND (CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END) IS NULL
UNION ALL
SELECT source_file, 'improvement_surcharge' AS column_name, CASE WHEN lower(CAST(improvement_surcharge AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(improvement_surcharge AS VARCHAR) END AS raw_value FROM landing_trips WHERE improvement_surcharge IS NOT NULL AND (CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END) IS NULL
UNION ALL
SELECT source_file, 'total_amount' AS column_name, CASE WHEN lower(CAST(total_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(total_amount AS VARCHAR) END AS raw_value FROM landing_trips WHERE total_amount IS NOT NULL AND (CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) IS NULL
UNION ALL
SELECT source_file, 'congestion_surcharge' AS column_name, CASE WHEN lower(CAST(congestion_surcharge AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(congestion_surcharge AS VARCHAR) END AS raw_value FROM landing_trips WHERE congestion_surcharge IS NOT NULL AND (CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END) IS NULL
UNION ALL
SELECT source_file, 'Airport_fee' AS column_name, CASE WHEN lower(CAST(Airport_fee AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(Airport_fee AS VARCHAR) END AS raw_value FROM landing_trips WHERE Airport_fee IS NOT NULL AND (CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END) IS NULL
UNION ALL
SELECT source_file, 'passenger_count' AS column_name, CAST(passenger_count AS VARCHAR) AS raw_value FROM landing_trips_drift WHERE passenger_count IS NOT NULL AND (TRY_CAST(passenger_count AS INTEGER)) IS NULL
UNION ALL
SELECT source_file, 'trip_distance' AS column_name, CASE WHEN lower(CAST(trip_distance AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(trip_distance AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE trip_distance IS NOT NULL AND (CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) IS NULL
UNION ALL
SELECT source_file, 'RatecodeID' AS column_name, CAST(RatecodeID AS VARCHAR) AS raw_value FROM landing_trips_drift WHERE RatecodeID IS NOT NULL AND (TRY_CAST(RatecodeID AS INTEGER)) IS NULL
UNION ALL
SELECT source_file, 'payment_type' AS column_name, CAST(payment_type AS VARCHAR) AS raw_value FROM landing_trips_drift WHERE payment_type IS NOT NULL AND (TRY_CAST(payment_type AS INTEGER)) IS NULL
UNION ALL
SELECT source_file, 'fare_amount' AS column_name, CASE WHEN lower(CAST(fare_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(fare_amount AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE fare_amount IS NOT NULL AND (CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) IS NULL
UNION ALL
SELECT source_file, 'extra' AS column_name, CASE WHEN lower(CAST(extra AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(extra AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE extra IS NOT NULL AND (CASE WHEN isnan(extra) THEN NULL ELSE extra END) IS NULL
UNION ALL
SELECT source_file, 'mta_tax' AS column_name, CASE WHEN lower(CAST(mta_tax AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(mta_tax AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE mta_tax IS NOT NULL AND (CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END) IS NULL
UNION ALL
SELECT source_file, 'tip_amount' AS column_name, CASE WHEN lower(CAST(tip_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(tip_amount AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE tip_amount IS NOT NULL AND (CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END) IS NULL
UNION ALL
SELECT source_file, 'tolls_amount' AS column_name, CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(tolls_amount AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE tolls_amount IS NOT NULL AND (CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END) IS NULL
UNION ALL
SELECT source_file, 'improvement_surcharge' AS column_name, CASE WHEN lower(CAST(improvement_surcharge AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(improvement_surcharge AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE improvement_surcharge IS NOT NULL AND (CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END) IS NULL
UNION ALL
SELECT source_file, 'total_amount' AS column_name, CASE WHEN lower(CAST(total_amount AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(total_amount AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE total_amount IS NOT NULL AND (CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END) IS NULL
UNION ALL
SELECT source_file, 'congestion_surcharge' AS column_name, congestion_surcharge AS raw_value FROM landing_trips_drift WHERE congestion_surcharge IS NOT NULL AND (CASE WHEN isnan(TRY_CAST(regexp_replace(congestion_surcharge, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN NULL ELSE TRY_CAST(regexp_replace(congestion_surcharge, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL
UNION ALL
SELECT source_file, 'Airport_fee' AS column_name, CASE WHEN lower(CAST(airport_fee AS VARCHAR)) = 'nan' THEN 'NaN' ELSE CAST(airport_fee AS VARCHAR) END AS raw_value FROM landing_trips_drift WHERE airport_fee IS NOT NULL AND (CASE WHEN isnan(airport_fee) THEN NULL ELSE airport_fee END) IS NULL
) GROUP BY ALL
