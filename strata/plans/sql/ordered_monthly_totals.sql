-- Revenue per observed pickup month in ascending month order, a NULL month last.
SELECT CAST(date_trunc('month', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_month,
       sum(TOTAL_AMOUNT) AS total_amount
FROM silver_trips
GROUP BY 1
ORDER BY 1 ASC NULLS LAST
