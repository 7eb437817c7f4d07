-- Latest recorded load per sink and input.
SELECT control_path, input_name, max(last_update) AS last_update, count(DISTINCT last_update) AS loads
FROM load_audit GROUP BY control_path, input_name
