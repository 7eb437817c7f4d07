-- Mean over observed pickup hours (date and hour) of the hourly passenger total.
SELECT CAST(avg(tt_passenger) AS DOUBLE) AS avg_hourly_passengers
FROM (
  SELECT date_trunc('hour', TPEP_PICKUP_DATETIME) AS pickup_hour, sum(PASSENGER_COUNT) AS tt_passenger
  FROM silver_trips
  GROUP BY 1
)
