-- An older-style file without the congestion and airport columns, given them back as NULL doubles.
SELECT * EXCLUDE (congestion_surcharge, airport_fee),
       CAST(NULL AS DOUBLE) AS congestion_surcharge,
       CAST(NULL AS DOUBLE) AS Airport_fee
FROM landing_trips_drift
