-- Mean over observed pickup months of the monthly revenue.
SELECT CAST(avg(total_amount) AS DOUBLE) AS avg_monthly_total
FROM (
  SELECT date_trunc('month', TPEP_PICKUP_DATETIME) AS pickup_month, sum(TOTAL_AMOUNT) AS total_amount
  FROM silver_trips
  GROUP BY 1
)
