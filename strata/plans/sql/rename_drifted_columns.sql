-- The second landing format with airport_fee spelled Airport_fee.
SELECT * RENAME (airport_fee AS Airport_fee) FROM landing_trips_drift
