-- Per landing file, trips picked up before or after the month the file is named for.
WITH r AS (
  SELECT source_file, tpep_pickup_datetime AS ts FROM landing_trips
  UNION ALL SELECT source_file, tpep_pickup_datetime FROM landing_trips_drift
), p AS (
  SELECT *, nullif(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4}-[0-9]{2})[^/]*$', 1), '') AS period FROM r
), b AS (
  SELECT *, make_timestamp(CAST(substr(period, 1, 4) AS BIGINT), CAST(substr(period, 6, 2) AS BIGINT), 1, 0, 0, 0) AS start FROM p
)
SELECT source_file, period, count(*) AS rows,
       count(*) FILTER (WHERE ts < start) AS before_period,
       count(*) FILTER (WHERE ts >= start + INTERVAL 1 MONTH) AS after_period
FROM b GROUP BY source_file, period
