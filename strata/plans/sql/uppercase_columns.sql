-- Bronze with upper-cased column names.
SELECT VendorID AS VENDORID, tpep_pickup_datetime AS TPEP_PICKUP_DATETIME, tpep_dropoff_datetime AS TPEP_DROPOFF_DATETIME,
       passenger_count AS PASSENGER_COUNT, trip_distance AS TRIP_DISTANCE, RatecodeID AS RATECODEID,
       store_and_fwd_flag AS STORE_AND_FWD_FLAG, PULocationID AS PULOCATIONID, DOLocationID AS DOLOCATIONID,
       payment_type AS PAYMENT_TYPE, fare_amount AS FARE_AMOUNT, extra AS EXTRA, mta_tax AS MTA_TAX,
       tip_amount AS TIP_AMOUNT, tolls_amount AS TOLLS_AMOUNT, improvement_surcharge AS IMPROVEMENT_SURCHARGE,
       total_amount AS TOTAL_AMOUNT, congestion_surcharge AS CONGESTION_SURCHARGE, Airport_fee AS AIRPORT_FEE,
       _timestamp AS _TIMESTAMP, _file_path AS _FILE_PATH, _file_modification_time AS _FILE_MODIFICATION_TIME
FROM bronze_trips
