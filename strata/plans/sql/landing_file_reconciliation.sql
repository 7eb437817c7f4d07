-- Listed landing files against the files the trip rows name.
WITH counts AS (
  SELECT source_file AS path, count(*) AS rows
  FROM (SELECT source_file FROM landing_trips UNION ALL SELECT source_file FROM landing_trips_drift)
  GROUP BY 1
)
SELECT coalesce(l.path, c.path) AS path, l.path IS NOT NULL AS listed, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       l.size_bytes, l.modified_at
FROM landing_files l FULL OUTER JOIN counts c ON l.path = c.path
