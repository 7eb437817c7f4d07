-- Per zone and day: trips started and ended there, and the largest excess of
-- pickups over drop-offs up to any pickup of the day, drop-offs of its instant included.
WITH t AS (
  SELECT * FROM silver_trips
  WHERE PULOCATIONID IS NOT NULL AND DOLOCATIONID IS NOT NULL AND TPEP_DROPOFF_DATETIME > TPEP_PICKUP_DATETIME
), e AS (
  SELECT PULOCATIONID AS zone_id, TPEP_PICKUP_DATETIME AS instant, 1 AS took, 0 AS gave FROM t
  UNION ALL SELECT DOLOCATIONID, TPEP_DROPOFF_DATETIME, 0, 1 FROM t
), r AS (
  SELECT *, CAST(instant AS DATE) AS day,
         sum(took - gave) OVER (PARTITION BY zone_id, CAST(instant AS DATE) ORDER BY instant RANGE UNBOUNDED PRECEDING) AS lacking
  FROM e
)
SELECT zone_id, day, CAST(sum(took) AS BIGINT) AS trips_started, CAST(sum(gave) AS BIGINT) AS trips_ended,
       CAST(greatest(max(lacking), 0) AS BIGINT) AS taxis_needed
FROM r GROUP BY zone_id, day
