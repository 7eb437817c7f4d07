-- Trip keys stored more than once in bronze with rows, versions, files and latest file time.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, improvement_surcharge + 0.0 AS improvement_surcharge,
       tolls_amount + 0.0 AS tolls_amount, passenger_count, trip_distance + 0.0 AS trip_distance, PULocationID,
       total_amount + 0.0 AS total_amount, count(*) AS rows,
       count(DISTINCT (VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance + 0.0, RatecodeID,
                       store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount + 0.0, extra + 0.0, mta_tax + 0.0,
                       tip_amount + 0.0, tolls_amount + 0.0, improvement_surcharge + 0.0, total_amount + 0.0,
                       congestion_surcharge + 0.0, Airport_fee + 0.0)) AS versions,
       count(DISTINCT _file_path) AS files, max(_file_modification_time) AS latest_file_time
FROM bronze_trips
GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, improvement_surcharge + 0.0, tolls_amount + 0.0,
         passenger_count, trip_distance + 0.0, PULocationID, total_amount + 0.0
HAVING count(*) > 1
