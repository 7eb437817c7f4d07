-- Each bronze pickup with its month, day and hour buckets and its date.
SELECT tpep_pickup_datetime,
       CAST(date_trunc('month', tpep_pickup_datetime) AS TIMESTAMP) AS month_bucket,
       CAST(date_trunc('day', tpep_pickup_datetime) AS TIMESTAMP) AS day_bucket,
       CAST(tpep_pickup_datetime AS DATE) AS day_date,
       CAST(date_trunc('hour', tpep_pickup_datetime) AS TIMESTAMP) AS hour_bucket
FROM bronze_trips
