-- The 24 hours of a day.
SELECT CAST(h AS INTEGER) AS hour FROM range(24) t(h)
