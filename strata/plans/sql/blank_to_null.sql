-- Bronze with zero-length strings turned into NULL.
SELECT * REPLACE (CASE WHEN length(store_and_fwd_flag) = 0 THEN NULL ELSE store_and_fwd_flag END AS store_and_fwd_flag,
                  CASE WHEN length(_file_path) = 0 THEN NULL ELSE _file_path END AS _file_path)
FROM bronze_trips
