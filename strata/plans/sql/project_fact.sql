-- Silver narrowed to the five fact columns, grain kept.
SELECT VENDORID, PASSENGER_COUNT, TOTAL_AMOUNT, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME FROM silver_trips
