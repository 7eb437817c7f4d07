-- Each logged instant rendered in UTC as yyyyMMddHHmmss and checked against its text.
SELECT last_update,
       strftime(make_timestamp(CAST(last_update AS BIGINT) * 1000), '%Y%m%d%H%M%S') AS rendered,
       strftime(make_timestamp(CAST(last_update AS BIGINT) * 1000), '%Y%m%d%H%M%S') = last_update_human AS agrees
FROM load_audit
