-- Trips, passengers and revenue per pickup zone and pickup month.
SELECT PULOCATIONID, CAST(date_trunc('month', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_month,
       count(*) AS trips, CAST(sum(PASSENGER_COUNT) AS BIGINT) AS passengers, sum(TOTAL_AMOUNT) AS total_amount
FROM silver_trips
GROUP BY 1, 2
