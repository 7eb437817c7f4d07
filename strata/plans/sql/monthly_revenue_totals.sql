-- Revenue per observed pickup month of the fact (silver rows).
SELECT CAST(date_trunc('month', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_month,
       sum(TOTAL_AMOUNT) AS total_amount
FROM silver_trips
GROUP BY 1
