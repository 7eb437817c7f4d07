-- Revenue of each pickup month after every delivery. A trip arrives with the
-- earliest listed file that holds its key.
WITH rows AS (
  SELECT source_file, TRY_CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge + 0.0 END AS improvement_surcharge,
         CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount + 0.0 END AS tolls_amount,
         CASE WHEN isnan(passenger_count) THEN NULL ELSE TRY_CAST(trunc(passenger_count) AS INTEGER) END AS passenger_count,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance + 0.0 END AS trip_distance,
         TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount + 0.0 END AS total_amount
  FROM landing_trips
  UNION ALL
  SELECT source_file, TRY_CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
         CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge + 0.0 END AS improvement_surcharge,
         CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount + 0.0 END AS tolls_amount,
         TRY_CAST(passenger_count AS INTEGER) AS passenger_count,
         CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance + 0.0 END AS trip_distance,
         TRY_CAST(PULocationID AS INTEGER) AS PULocationID,
         CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount + 0.0 END AS total_amount
  FROM landing_trips_drift
), trips AS (
  SELECT r.* EXCLUDE (source_file), min(f.modified_at) AS delivered_at
  FROM rows r JOIN landing_files f ON f.path = r.source_file GROUP BY ALL
)
SELECT DISTINCT date_trunc('month', t.tpep_pickup_datetime) AS pickup_month, t.delivered_at,
       (SELECT count(*) FROM trips n WHERE n.delivered_at = t.delivered_at
          AND date_trunc('month', n.tpep_pickup_datetime) = date_trunc('month', t.tpep_pickup_datetime)) AS new_trips,
       (SELECT count(*) FROM trips n WHERE n.delivered_at <= t.delivered_at
          AND date_trunc('month', n.tpep_pickup_datetime) = date_trunc('month', t.tpep_pickup_datetime)) AS trips,
       (SELECT sum(total_amount) FROM trips n WHERE n.delivered_at <= t.delivered_at
          AND date_trunc('month', n.tpep_pickup_datetime) = date_trunc('month', t.tpep_pickup_datetime)) AS total_amount
FROM (SELECT DISTINCT date_trunc('month', tpep_pickup_datetime) AS tpep_pickup_datetime, delivered_at FROM trips) t
