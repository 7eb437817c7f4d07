-- Every fact row with the 2023 calendar row of its pickup hour's hashed key.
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
fp AS (SELECT VENDORID, PASSENGER_COUNT, TOTAL_AMOUNT, TPEP_PICKUP_DATETIME, TPEP_DROPOFF_DATETIME, CAST(year(TPEP_PICKUP_DATETIME) AS INTEGER) AS Y, CAST(month(TPEP_PICKUP_DATETIME) AS INTEGER) AS MO, CAST(day(TPEP_PICKUP_DATETIME) AS INTEGER) AS D, CAST(hour(TPEP_PICKUP_DATETIME) AS INTEGER) AS H FROM silver_trips),
fp_h1 AS (SELECT *, CAST(42 AS HUGEINT) AS __h, CAST(0 AS HUGEINT) AS __k, CAST(0 AS HUGEINT) AS __t FROM fp),
fp_h2 AS (SELECT * REPLACE (((CAST(CAST(Y AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM fp_h1),
fp_h3 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM fp_h2),
fp_h4 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM fp_h3),
fp_h5 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM fp_h4),
fp_h6 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM fp_h5),
fp_h7 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h6),
fp_h8 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM fp_h7),
fp_h9 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM fp_h8),
fp_h10 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM fp_h9),
fp_h11 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h10),
fp_h12 AS (SELECT * REPLACE (((CAST(CAST(MO AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM fp_h11),
fp_h13 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM fp_h12),
fp_h14 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM fp_h13),
fp_h15 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM fp_h14),
fp_h16 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM fp_h15),
fp_h17 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h16),
fp_h18 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM fp_h17),
fp_h19 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM fp_h18),
fp_h20 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM fp_h19),
fp_h21 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h20),
fp_h22 AS (SELECT * REPLACE (((CAST(CAST(D AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM fp_h21),
fp_h23 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM fp_h22),
fp_h24 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM fp_h23),
fp_h25 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM fp_h24),
fp_h26 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM fp_h25),
fp_h27 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h26),
fp_h28 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM fp_h27),
fp_h29 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM fp_h28),
fp_h30 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM fp_h29),
fp_h31 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h30),
fp_h32 AS (SELECT * REPLACE (((CAST(CAST(H AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM fp_h31),
fp_h33 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM fp_h32),
fp_h34 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM fp_h33),
fp_h35 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM fp_h34),
fp_h36 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM fp_h35),
fp_h37 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h36),
fp_h38 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM fp_h37),
fp_h39 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM fp_h38),
fp_h40 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM fp_h39),
fp_h41 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM fp_h40),
fp_keyed AS (SELECT * EXCLUDE (__h, __k, __t), CASE WHEN Y IS NULL OR MO IS NULL OR D IS NULL OR H IS NULL THEN NULL ELSE CAST(abs(CASE WHEN __h >= 2147483648 THEN __h - 4294967296 ELSE __h END) AS BIGINT) END AS SK_CALENDAR FROM fp_h41)
SELECT f.VENDORID, f.PASSENGER_COUNT, f.TOTAL_AMOUNT, f.TPEP_PICKUP_DATETIME, f.TPEP_DROPOFF_DATETIME, f.SK_CALENDAR, c.HOUR, c.DAY, c.MONTH, c.YEAR FROM fp_keyed f LEFT JOIN calp_keyed c ON f.SK_CALENDAR = c.SK_CALENDAR
