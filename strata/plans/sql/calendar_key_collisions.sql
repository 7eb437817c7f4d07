-- Hours of the pickup span whose hashed calendar key another hour shares.
WITH span AS (SELECT unnest(generate_series(CAST(CAST(min(TPEP_PICKUP_DATETIME) AS DATE) AS TIMESTAMP), CAST(CAST(max(TPEP_PICKUP_DATETIME) AS DATE) AS TIMESTAMP) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hr FROM silver_trips),
sp AS (SELECT CAST(year(hr) AS INTEGER) AS YEAR, CAST(month(hr) AS INTEGER) AS MONTH, CAST(day(hr) AS INTEGER) AS DAY, CAST(hour(hr) AS INTEGER) AS HOUR FROM span),
sp_h1 AS (SELECT *, CAST(42 AS HUGEINT) AS __h, CAST(0 AS HUGEINT) AS __k, CAST(0 AS HUGEINT) AS __t FROM sp),
sp_h2 AS (SELECT * REPLACE (((CAST(CAST(YEAR AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM sp_h1),
sp_h3 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM sp_h2),
sp_h4 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM sp_h3),
sp_h5 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM sp_h4),
sp_h6 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM sp_h5),
sp_h7 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h6),
sp_h8 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM sp_h7),
sp_h9 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM sp_h8),
sp_h10 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM sp_h9),
sp_h11 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h10),
sp_h12 AS (SELECT * REPLACE (((CAST(CAST(MONTH AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM sp_h11),
sp_h13 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM sp_h12),
sp_h14 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM sp_h13),
sp_h15 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM sp_h14),
sp_h16 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM sp_h15),
sp_h17 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h16),
sp_h18 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM sp_h17),
sp_h19 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM sp_h18),
sp_h20 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM sp_h19),
sp_h21 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h20),
sp_h22 AS (SELECT * REPLACE (((CAST(CAST(DAY AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM sp_h21),
sp_h23 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM sp_h22),
sp_h24 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM sp_h23),
sp_h25 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM sp_h24),
sp_h26 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM sp_h25),
sp_h27 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h26),
sp_h28 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM sp_h27),
sp_h29 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM sp_h28),
sp_h30 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM sp_h29),
sp_h31 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h30),
sp_h32 AS (SELECT * REPLACE (((CAST(CAST(HOUR AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM sp_h31),
sp_h33 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM sp_h32),
sp_h34 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM sp_h33),
sp_h35 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM sp_h34),
sp_h36 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM sp_h35),
sp_h37 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h36),
sp_h38 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM sp_h37),
sp_h39 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM sp_h38),
sp_h40 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM sp_h39),
sp_h41 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM sp_h40),
sp_keyed AS (SELECT * EXCLUDE (__h, __k, __t), CASE WHEN YEAR IS NULL OR MONTH IS NULL OR DAY IS NULL OR HOUR IS NULL THEN NULL ELSE CAST(abs(CASE WHEN __h >= 2147483648 THEN __h - 4294967296 ELSE __h END) AS BIGINT) END AS SK_CALENDAR FROM sp_h41),
shared AS (SELECT *, count(*) OVER (PARTITION BY SK_CALENDAR) AS hours_sharing FROM sp_keyed)
SELECT CAST(YEAR AS BIGINT) * 1000000 + MONTH * 10000 + DAY * 100 + HOUR AS ordinal_key, SK_CALENDAR, CAST(hours_sharing AS BIGINT) AS hours_sharing FROM shared WHERE hours_sharing >= 2
