-- Mean over observed pickup days of the daily passenger total.
SELECT CAST(avg(tt_passenger) AS DOUBLE) AS avg_daily_passengers
FROM (
  SELECT date_trunc('day', TPEP_PICKUP_DATETIME) AS pickup_day, sum(PASSENGER_COUNT) AS tt_passenger
  FROM silver_trips
  GROUP BY 1
)
