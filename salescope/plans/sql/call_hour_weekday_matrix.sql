WITH c0 AS (SELECT *, TRY_CAST(CASE WHEN regexp_matches(call_start, '^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\s*$') THEN replace(trim(call_start, ' 	
'), 'T', ' ') END AS TIMESTAMP) AS ts FROM crm_calls),
c AS (
  SELECT call_id, ts AS call_start, strftime(ts, '%Y-%m') AS call_month,
    dayname(ts) AS call_weekday, CAST(hour(ts) AS INTEGER) AS call_hour, manager, call_type,
    CASE WHEN isnan(duration_s) THEN NULL ELSE duration_s END AS duration_s, deal_id
  FROM c0)
SELECT call_weekday, call_hour, count(*) AS calls,
  (count(*) FILTER (WHERE duration_s >= 3)) / count(*) * 100 AS meaningful_pct
FROM c WHERE call_start IS NOT NULL GROUP BY call_weekday, call_hour
