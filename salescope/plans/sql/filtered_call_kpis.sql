WITH c0 AS (SELECT *, TRY_CAST(CASE WHEN regexp_matches(call_start, '^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\s*$') THEN replace(trim(call_start, ' 	
'), 'T', ' ') END AS TIMESTAMP) AS ts FROM crm_calls),
c AS (
  SELECT call_id, ts AS call_start, strftime(ts, '%Y-%m') AS call_month,
    dayname(ts) AS call_weekday, CAST(hour(ts) AS INTEGER) AS call_hour, manager, call_type,
    CASE WHEN isnan(duration_s) THEN NULL ELSE duration_s END AS duration_s, deal_id
  FROM c0)
SELECT count(*) AS total_calls,
  CASE WHEN count(*) = 0 THEN 0 ELSE avg(duration_s) END AS avg_duration,
  count(*) FILTER (WHERE duration_s >= 3) AS meaningful,
  CASE WHEN count(*) = 0 THEN 0 ELSE (count(*) FILTER (WHERE duration_s >= 3)) / count(*) * 100 END AS meaningful_pct,
  CASE WHEN count(*) = 0 THEN 0 ELSE avg(duration_s) FILTER (WHERE duration_s < 5) END AS short_avg,
  count(DISTINCT manager) AS managers
FROM (SELECT * FROM c WHERE call_month BETWEEN '2024-01' AND '2024-06' AND call_type = 'Outbound')
