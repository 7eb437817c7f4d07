-- Every day from the earliest to the latest order date.
SELECT CAST(unnest(generate_series(CAST(min(o_orderdate) AS DATE), CAST(max(o_orderdate) AS DATE), INTERVAL 1 DAY)) AS DATE) AS data
FROM orders
HAVING min(o_orderdate) IS NOT NULL
