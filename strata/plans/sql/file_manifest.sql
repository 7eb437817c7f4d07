-- Files lying directly in the landing folder, from its listing.
SELECT path, size_bytes, modified_at FROM landing_files
WHERE starts_with(path, '/lake/landing/yellow_taxi_files/')
  AND NOT contains(substr(path, length('/lake/landing/yellow_taxi_files/') + 1), '/')
