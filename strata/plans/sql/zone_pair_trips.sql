-- Trips and revenue per pickup zone, drop-off zone and pickup month.
SELECT PULOCATIONID, DOLOCATIONID, CAST(date_trunc('month', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_month,
       count(*) AS trips, sum(TOTAL_AMOUNT) AS total_amount
FROM silver_trips
GROUP BY 1, 2, 3
