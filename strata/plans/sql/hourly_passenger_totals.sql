-- Passengers per observed pickup hour (date and hour), with the hour's date.
SELECT CAST(pickup_hour AS DATE) AS pickup_day, pickup_hour, tt_passenger
FROM (
  SELECT CAST(date_trunc('hour', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_hour,
         CAST(sum(PASSENGER_COUNT) AS BIGINT) AS tt_passenger
  FROM silver_trips
  GROUP BY 1
)
