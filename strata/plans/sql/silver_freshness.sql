-- Silver rows per load stamp, and whether silver's control log records that load.
WITH per_stamp AS (
  SELECT _timestamp, count(*) AS rows FROM silver_trips GROUP BY _timestamp
), logged AS (
  SELECT last_update, max(last_update_human) AS last_update_human FROM load_audit
  WHERE contains(control_path, '/silver/') GROUP BY last_update
)
SELECT p._timestamp, p.rows, l.last_update IS NOT NULL AS logged, l.last_update_human
FROM per_stamp p LEFT JOIN logged l ON p._timestamp = l.last_update
