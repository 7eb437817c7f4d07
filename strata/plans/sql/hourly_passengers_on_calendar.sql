-- Trips and passengers for every hour of 2023, empty hours included.
WITH hrs AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS hr),
calp AS (SELECT CAST(year(hr) AS INTEGER) AS YEAR, CAST(month(hr) AS INTEGER) AS MONTH, CAST(day(hr) AS INTEGER) AS DAY, CAST(hour(hr) AS INTEGER) AS HOUR FROM hrs),
calp_h1 AS (SELECT *, CAST(42 AS HUGEINT) AS __h, CAST(0 AS HUGEINT) AS __k, CAST(0 AS HUGEINT) AS __t FROM calp),
calp_h2 AS (SELECT * REPLACE (((CAST(CAST(YEAR AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM calp_h1),
calp_h3 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM calp_h2),
calp_h4 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM calp_h3),
calp_h5 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM calp_h4),
calp_h6 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM calp_h5),
calp_h7 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h6),
calp_h8 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM calp_h7),
calp_h9 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM calp_h8),
calp_h10 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM calp_h9),
calp_h11 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h10),
calp_h12 AS (SELECT * REPLACE (((CAST(CAST(MONTH AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM calp_h11),
calp_h13 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM calp_h12),
calp_h14 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM calp_h13),
calp_h15 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM calp_h14),
calp_h16 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM calp_h15),
calp_h17 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h16),
calp_h18 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM calp_h17),
calp_h19 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM calp_h18),
calp_h20 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM calp_h19),
calp_h21 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h20),
calp_h22 AS (SELECT * REPLACE (((CAST(CAST(DAY AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM calp_h21),
calp_h23 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM calp_h22),
calp_h24 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM calp_h23),
calp_h25 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM calp_h24),
calp_h26 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM calp_h25),
calp_h27 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h26),
calp_h28 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM calp_h27),
calp_h29 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM calp_h28),
calp_h30 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM calp_h29),
calp_h31 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h30),
calp_h32 AS (SELECT * REPLACE (((CAST(CAST(HOUR AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM calp_h31),
calp_h33 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM calp_h32),
calp_h34 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM calp_h33),
calp_h35 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM calp_h34),
calp_h36 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM calp_h35),
calp_h37 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h36),
calp_h38 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM calp_h37),
calp_h39 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM calp_h38),
calp_h40 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM calp_h39),
calp_h41 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM calp_h40),
calp_keyed AS (SELECT * EXCLUDE (__h, __k, __t), CASE WHEN YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL OR HOUR IS NULL THEN NULL ELSE CAST(abs(CASE WHEN __h >= 2147483648 THEN __h - 4294967296 ELSE __h END) AS BIGINT) END AS SK_CALENDAR FROM calp_h41),
t AS (SELECT CAST(year(TPEP_PICKUP_DATETIME) AS INTEGER) AS YEAR, CAST(month(TPEP_PICKUP_DATETIME) AS INTEGER) AS MONTH, CAST(day(TPEP_PICKUP_DATETIME) AS INTEGER) AS DAY, CAST(hour(TPEP_PICKUP_DATETIME) AS INTEGER) AS HOUR, count(*) AS TRIPS, CAST(sum(PASSENGER_COUNT) AS BIGINT) AS PASSENGERS FROM silver_trips WHERE TPEP_PICKUP_DATETIME >= TIMESTAMP '2023-01-01' AND TPEP_PICKUP_DATETIME < TIMESTAMP '2024-01-01' GROUP BY ALL)
SELECT c.SK_CALENDAR, c.YEAR, c.MONTH, c.DAY, c.HOUR, CAST(coalesce(t.TRIPS, 0) AS BIGINT) AS TRIPS, t.PASSENGERS FROM calp_keyed c LEFT JOIN t USING (YEAR, MONTH, DAY, HOUR)
