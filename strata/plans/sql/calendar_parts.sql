-- Each silver pickup with its year, month, day of month and hour.
SELECT TPEP_PICKUP_DATETIME,
       CAST(year(TPEP_PICKUP_DATETIME) AS INTEGER) AS YEAR, CAST(month(TPEP_PICKUP_DATETIME) AS INTEGER) AS MONTH,
       CAST(day(TPEP_PICKUP_DATETIME) AS INTEGER) AS DAY, CAST(hour(TPEP_PICKUP_DATETIME) AS INTEGER) AS HOUR
FROM silver_trips
