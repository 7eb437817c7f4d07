-- Hourly calendar over the span of silver pickups with the yyyyMMddHH key.
WITH hrs AS (
  SELECT unnest(generate_series(CAST(CAST(min(TPEP_PICKUP_DATETIME) AS DATE) AS TIMESTAMP),
                                CAST(CAST(max(TPEP_PICKUP_DATETIME) AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR,
                                INTERVAL 1 HOUR)) AS hr
  FROM silver_trips
)
SELECT CAST(year(hr) AS BIGINT) * 1000000 + month(hr) * 10000 + day(hr) * 100 + hour(hr) AS SK_CALENDAR,
       CAST(hour(hr) AS INTEGER) AS HOUR, CAST(day(hr) AS INTEGER) AS DAY,
       CAST(month(hr) AS INTEGER) AS MONTH, CAST(year(hr) AS INTEGER) AS YEAR
FROM hrs
