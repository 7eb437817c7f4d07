-- Most trips under way at one instant of each hour in which a trip starts. The
-- number only rises at a pickup, so pickups and the hour's first instant decide.
WITH t AS (
  SELECT TPEP_PICKUP_DATETIME AS p, TPEP_DROPOFF_DATETIME AS d FROM silver_trips
  WHERE TPEP_DROPOFF_DATETIME > TPEP_PICKUP_DATETIME
), h AS (
  SELECT date_trunc('hour', p) AS hour, count(*) AS trips_started FROM t GROUP BY 1
), i AS (
  SELECT DISTINCT date_trunc('hour', p) AS hour, p AS instant FROM t
  UNION SELECT hour, hour FROM h
), s AS (
  SELECT p AS instant, count(*) AS n FROM t GROUP BY 1
), e AS (
  SELECT d AS instant, count(*) AS n FROM t GROUP BY 1
), begun AS (SELECT instant, sum(n) OVER (ORDER BY instant) AS n FROM s),
ended AS (SELECT instant, sum(n) OVER (ORDER BY instant) AS n FROM e)
SELECT i.hour AS pickup_hour, CAST(any_value(h.trips_started) AS BIGINT) AS trips_started,
       CAST(max(coalesce(begun.n, 0) - coalesce(ended.n, 0)) AS BIGINT) AS peak_trips
FROM i JOIN h USING (hour)
ASOF LEFT JOIN begun ON i.instant >= begun.instant
ASOF LEFT JOIN ended ON i.instant >= ended.instant
GROUP BY i.hour
