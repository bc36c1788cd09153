WITH c0 AS (SELECT *, TRY_CAST(CASE WHEN regexp_matches(call_start, '^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\s*$') THEN replace(trim(call_start, ' 	
'), 'T', ' ') END AS TIMESTAMP) AS ts FROM crm_calls),
c AS (
  SELECT call_id, ts AS call_start, strftime(ts, '%Y-%m') AS call_month,
    dayname(ts) AS call_weekday, CAST(hour(ts) AS INTEGER) AS call_hour, manager, call_type,
    CASE WHEN isnan(duration_s) THEN NULL ELSE duration_s END AS duration_s, deal_id
  FROM c0),
ck AS (SELECT count(*) AS total_calls,
  CASE WHEN count(*) = 0 THEN 0 ELSE avg(duration_s) END AS avg_duration,
  count(*) FILTER (WHERE duration_s >= 3) AS meaningful,
  CASE WHEN count(*) = 0 THEN 0 ELSE (count(*) FILTER (WHERE duration_s >= 3)) / count(*) * 100 END AS meaningful_pct,
  CASE WHEN count(*) = 0 THEN 0 ELSE avg(duration_s) FILTER (WHERE duration_s < 5) END AS short_avg,
  count(DISTINCT manager) AS managers
FROM c),
bh AS (SELECT call_hour, count(*) AS calls FROM c WHERE call_hour IS NOT NULL GROUP BY call_hour),
bm AS (SELECT call_month, count(*) AS calls FROM c GROUP BY call_month),
ty AS (SELECT call_type, count(*) AS calls, count(*) / sum(count(*)) OVER () * 100 AS pct FROM c WHERE call_type IS NOT NULL GROUP BY call_type),
cm AS (
  SELECT manager, count(*) AS total_calls, avg(duration_s) AS avg_duration,
    round_even((count(*) FILTER (WHERE duration_s >= 3)) / count(*) * 100 * 10, 0) / 10 AS meaningful_share
  FROM c WHERE manager IS NOT NULL GROUP BY manager),
cml AS (
  SELECT CAST(row_number() OVER (ORDER BY meaningful_share DESC NULLS LAST, manager) AS INTEGER) AS position, *
  FROM cm)
SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'total_calls' AS metric, CAST(total_calls AS DOUBLE) AS value FROM ck
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'avg_duration' AS metric, CAST(avg_duration AS DOUBLE) AS value FROM ck
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'meaningful' AS metric, CAST(meaningful AS DOUBLE) AS value FROM ck
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'meaningful_pct' AS metric, CAST(meaningful_pct AS DOUBLE) AS value FROM ck
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'short_avg' AS metric, CAST(short_avg AS DOUBLE) AS value FROM ck
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'managers' AS metric, CAST(managers AS DOUBLE) AS value FROM ck
UNION ALL SELECT 'by_hour' AS section, CAST(call_hour AS VARCHAR) AS key, 'calls' AS metric, CAST(calls AS DOUBLE) AS value FROM bh
UNION ALL SELECT 'by_month' AS section, CAST(call_month AS VARCHAR) AS key, 'calls' AS metric, CAST(calls AS DOUBLE) AS value FROM bm
UNION ALL SELECT 'types' AS section, CAST(call_type AS VARCHAR) AS key, 'calls' AS metric, CAST(calls AS DOUBLE) AS value FROM ty
UNION ALL SELECT 'types' AS section, CAST(call_type AS VARCHAR) AS key, 'pct' AS metric, CAST(pct AS DOUBLE) AS value FROM ty
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'position' AS metric, CAST(position AS DOUBLE) AS value FROM cml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'total_calls' AS metric, CAST(total_calls AS DOUBLE) AS value FROM cml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'avg_duration' AS metric, CAST(avg_duration AS DOUBLE) AS value FROM cml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'meaningful_share' AS metric, CAST(meaningful_share AS DOUBLE) AS value FROM cml
