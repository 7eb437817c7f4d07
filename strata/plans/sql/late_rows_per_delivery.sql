-- Per landing file and earlier pickup month: trips that arrived in a later month's file.
WITH r AS (
  SELECT source_file, tpep_pickup_datetime AS ts FROM landing_trips
  UNION ALL SELECT source_file, tpep_pickup_datetime FROM landing_trips_drift
), p AS (
  SELECT *, nullif(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})[^/]*$', 1), '') AS period FROM r
)
SELECT source_file, period, CAST(date_trunc('month', ts) AS TIMESTAMP) AS pickup_month, count(*) AS rows
FROM p
WHERE ts < make_timestamp(CAST(substr(period, 1, 4) AS BIGINT), CAST(substr(period, 6, 2) AS BIGINT), 1, 0, 0, 0)
GROUP BY ALL
