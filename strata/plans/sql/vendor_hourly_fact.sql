-- Trips, passengers and revenue per vendor and pickup hour with the hashed calendar key.
WITH vh AS (SELECT VENDORID, CAST(date_trunc('hour', TPEP_PICKUP_DATETIME) AS TIMESTAMP) AS PICKUP_HOUR, count(*) AS TRIPS, CAST(sum(PASSENGER_COUNT) AS BIGINT) AS PASSENGERS, sum(TOTAL_AMOUNT) AS TOTAL_AMOUNT FROM silver_trips GROUP BY ALL),
vp AS (SELECT *, CAST(year(PICKUP_HOUR) AS INTEGER) AS Y, CAST(month(PICKUP_HOUR) AS INTEGER) AS MO, CAST(day(PICKUP_HOUR) AS INTEGER) AS D, CAST(hour(PICKUP_HOUR) AS INTEGER) AS H FROM vh),
vp_h1 AS (SELECT *, CAST(42 AS HUGEINT) AS __h, CAST(0 AS HUGEINT) AS __k, CAST(0 AS HUGEINT) AS __t FROM vp),
vp_h2 AS (SELECT * REPLACE (((CAST(CAST(Y AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM vp_h1),
vp_h3 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM vp_h2),
vp_h4 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM vp_h3),
vp_h5 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM vp_h4),
vp_h6 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM vp_h5),
vp_h7 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h6),
vp_h8 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM vp_h7),
vp_h9 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM vp_h8),
vp_h10 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM vp_h9),
vp_h11 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h10),
vp_h12 AS (SELECT * REPLACE (((CAST(CAST(MO AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM vp_h11),
vp_h13 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM vp_h12),
vp_h14 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM vp_h13),
vp_h15 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM vp_h14),
vp_h16 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM vp_h15),
vp_h17 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h16),
vp_h18 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM vp_h17),
vp_h19 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM vp_h18),
vp_h20 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM vp_h19),
vp_h21 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h20),
vp_h22 AS (SELECT * REPLACE (((CAST(CAST(D AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM vp_h21),
vp_h23 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM vp_h22),
vp_h24 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM vp_h23),
vp_h25 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM vp_h24),
vp_h26 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM vp_h25),
vp_h27 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h26),
vp_h28 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM vp_h27),
vp_h29 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM vp_h28),
vp_h30 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM vp_h29),
vp_h31 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h30),
vp_h32 AS (SELECT * REPLACE (((CAST(CAST(H AS INTEGER) AS HUGEINT) & 4294967295) * 3432918353) & 4294967295 AS __k) FROM vp_h31),
vp_h33 AS (SELECT * REPLACE (((((__k << 15) | (__k >> 17)) & 4294967295) * 461845907) & 4294967295 AS __k) FROM vp_h32),
vp_h34 AS (SELECT * REPLACE (xor(__h, __k) & 4294967295 AS __t) FROM vp_h33),
vp_h35 AS (SELECT * REPLACE (((((__t << 13) | (__t >> 19)) & 4294967295) * 5 + 3864292196) & 4294967295 AS __h) FROM vp_h34),
vp_h36 AS (SELECT * REPLACE (xor(__h, 4) AS __h) FROM vp_h35),
vp_h37 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h36),
vp_h38 AS (SELECT * REPLACE ((__h * 2246822507) & 4294967295 AS __h) FROM vp_h37),
vp_h39 AS (SELECT * REPLACE (xor(__h, __h >> 13) AS __h) FROM vp_h38),
vp_h40 AS (SELECT * REPLACE ((__h * 3266489909) & 4294967295 AS __h) FROM vp_h39),
vp_h41 AS (SELECT * REPLACE (xor(__h, __h >> 16) AS __h) FROM vp_h40),
vp_keyed AS (SELECT * EXCLUDE (__h, __k, __t), CASE WHEN Y IS NULL OR MO IS NULL OR D IS NULL OR H IS NULL THEN NULL ELSE CAST(abs(CASE WHEN __h >= 2147483648 THEN __h - 4294967296 ELSE __h END) AS BIGINT) END AS SK_CALENDAR FROM vp_h41)
SELECT VENDORID, PICKUP_HOUR, SK_CALENDAR, TRIPS, PASSENGERS, TOTAL_AMOUNT FROM vp_keyed
