-- Passengers per observed pickup day.
SELECT CAST(date_trunc('day', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS pickup_day,
       CAST(sum(PASSENGER_COUNT) AS BIGINT) AS tt_passenger
FROM silver_trips
GROUP BY 1
