-- Groups of at least ten trips, each trip in the finest group that has ten left.
WITH t AS (
  SELECT PULOCATIONID AS pu, DOLOCATIONID AS d, TOTAL_AMOUNT AS amount, date_trunc('hour', TPEP_PICKUP_DATETIME) AS h,
         date_trunc('day', TPEP_PICKUP_DATETIME) AS day, date_trunc('month', TPEP_PICKUP_DATETIME) AS m
  FROM (SELECT DISTINCT * EXCLUDE (_timestamp) FROM silver_trips)),
a AS (SELECT *, count(*) OVER (PARTITION BY pu, d, h) >= 10 AS out FROM t),
b AS (SELECT * EXCLUDE (out), count(*) OVER (PARTITION BY pu, d, day) >= 10 AS out FROM a WHERE NOT out),
c AS (SELECT * EXCLUDE (out), count(*) OVER (PARTITION BY pu, day) >= 10 AS out FROM b WHERE NOT out),
e AS (SELECT * EXCLUDE (out), count(*) OVER (PARTITION BY pu, m) >= 10 AS out FROM c WHERE NOT out),
released AS (
  SELECT 1 AS level, pu, d, h AS since, amount FROM a WHERE out
  UNION ALL SELECT 2, pu, d, day, amount FROM b WHERE out
  UNION ALL SELECT 3, pu, NULL, day, amount FROM c WHERE out
  UNION ALL SELECT 4, pu, NULL, m, amount FROM e WHERE out)
SELECT level, pu AS PULOCATIONID, d AS DOLOCATIONID, CAST(since AS TIMESTAMP) AS pickup_from, count(*) AS trips,
       sum(amount) AS total_amount
FROM released GROUP BY ALL
