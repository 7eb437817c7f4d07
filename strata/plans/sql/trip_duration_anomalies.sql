-- Per pickup month: trips, and drop-offs before, at, or more than a day after the pickup.
SELECT CAST(date_trunc('month', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_month, count(*) AS trips,
       count(*) FILTER (WHERE TPEP_DROPOFF_DATETIME < TPEP_PICKUP_DATETIME) AS ends_before_start,
       count(*) FILTER (WHERE TPEP_DROPOFF_DATETIME = TPEP_PICKUP_DATETIME) AS zero_duration,
       count(*) FILTER (WHERE TPEP_DROPOFF_DATETIME > TPEP_PICKUP_DATETIME + INTERVAL 1 DAY) AS over_one_day
FROM silver_trips
GROUP BY 1
