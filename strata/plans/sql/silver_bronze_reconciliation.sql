-- Trip keys of bronze and silver side by side with row counts.
WITH b AS (
  SELECT VendorID AS k1, tpep_pickup_datetime AS k2, tpep_dropoff_datetime AS k3, improvement_surcharge + 0.0 AS k4,
         tolls_amount + 0.0 AS k5, passenger_count AS k6, trip_distance + 0.0 AS k7, PULocationID AS k8,
         total_amount + 0.0 AS k9, count(*) AS n
  FROM bronze_trips GROUP BY ALL
), s AS (
  SELECT VENDORID AS k1, TPEP_PICKUP_DATETIME AS k2, TPEP_DROPOFF_DATETIME AS k3, IMPROVEMENT_SURCHARGE + 0.0 AS k4,
         TOLLS_AMOUNT + 0.0 AS k5, PASSENGER_COUNT AS k6, TRIP_DISTANCE + 0.0 AS k7, PULOCATIONID AS k8,
         TOTAL_AMOUNT + 0.0 AS k9, count(*) AS n
  FROM silver_trips GROUP BY ALL
)
SELECT coalesce(b.k1, s.k1) AS VendorID, coalesce(b.k2, s.k2) AS tpep_pickup_datetime, coalesce(b.k3, s.k3) AS tpep_dropoff_datetime,
       CASE WHEN b.n IS NOT NULL THEN b.k4 ELSE s.k4 END AS improvement_surcharge,
       CASE WHEN b.n IS NOT NULL THEN b.k5 ELSE s.k5 END AS tolls_amount,
       CASE WHEN b.n IS NOT NULL THEN b.k6 ELSE s.k6 END AS passenger_count,
       CASE WHEN b.n IS NOT NULL THEN b.k7 ELSE s.k7 END AS trip_distance,
       CASE WHEN b.n IS NOT NULL THEN b.k8 ELSE s.k8 END AS PULocationID,
       CASE WHEN b.n IS NOT NULL THEN b.k9 ELSE s.k9 END AS total_amount,
       CAST(coalesce(b.n, 0) AS BIGINT) AS bronze_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows,
       CASE WHEN b.n IS NOT NULL AND s.n IS NOT NULL THEN 'both' WHEN b.n IS NOT NULL THEN 'bronze_only' ELSE 'silver_only' END AS side
FROM b FULL OUTER JOIN s
  ON b.k1 IS NOT DISTINCT FROM s.k1 AND b.k2 IS NOT DISTINCT FROM s.k2 AND b.k3 IS NOT DISTINCT FROM s.k3
 AND b.k4 IS NOT DISTINCT FROM s.k4 AND b.k5 IS NOT DISTINCT FROM s.k5 AND b.k6 IS NOT DISTINCT FROM s.k6
 AND b.k7 IS NOT DISTINCT FROM s.k7 AND b.k8 IS NOT DISTINCT FROM s.k8 AND b.k9 IS NOT DISTINCT FROM s.k9
