-- Silver's snapshot as stored.
SELECT * FROM silver_trips
