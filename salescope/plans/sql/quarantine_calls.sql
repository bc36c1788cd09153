WITH c0 AS (SELECT *, TRY_CAST(CASE WHEN regexp_matches(call_start, '^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\s*$') THEN replace(trim(call_start, ' 	
'), 'T', ' ') END AS TIMESTAMP) AS ts FROM crm_calls)
SELECT DISTINCT call_id, 'bad_start' AS reason, call_start AS value FROM c0 WHERE ts IS NULL
UNION SELECT DISTINCT call_id, 'no_duration', NULL FROM c0 WHERE duration_s IS NULL OR isnan(duration_s)
UNION SELECT DISTINCT call_id, 'negative_duration', NULL FROM c0 WHERE duration_s < 0
