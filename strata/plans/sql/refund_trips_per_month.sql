-- Trips with a negative total and no positive charge, per pickup month.
SELECT CAST(date_trunc('month', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_month,
       count(*) AS refund_trips, sum(TOTAL_AMOUNT) AS refund_amount
FROM silver_trips
WHERE TOTAL_AMOUNT < 0
  AND (FARE_AMOUNT > 0) IS NOT TRUE AND (EXTRA > 0) IS NOT TRUE AND (MTA_TAX > 0) IS NOT TRUE
  AND (TIP_AMOUNT > 0) IS NOT TRUE AND (TOLLS_AMOUNT > 0) IS NOT TRUE AND (IMPROVEMENT_SURCHARGE > 0) IS NOT TRUE
  AND (CONGESTION_SURCHARGE > 0) IS NOT TRUE AND (AIRPORT_FEE > 0) IS NOT TRUE
GROUP BY 1
