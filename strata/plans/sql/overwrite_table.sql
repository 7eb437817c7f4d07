-- Bronze without lineage, as written and read back.
SELECT * EXCLUDE (_file_path, _file_modification_time) FROM bronze_trips
