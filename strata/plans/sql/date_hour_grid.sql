-- Every day of the events' span crossed with the 24 hours.
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY)) AS DATE) AS data
  FROM events
)
SELECT data, CAST(h AS INTEGER) AS hour FROM days, range(24) t(h)
