-- Landing rows with the path and modification time of their listed file.
SELECT t.*, t.source_file AS _file_path, l.modified_at AS _file_modification_time
FROM landing_trips t LEFT JOIN landing_files l ON t.source_file = l.path
