SELECT call_id, count(*) AS copies,
  count(DISTINCT (call_id, call_start, manager, call_type, duration_s, deal_id)) = 1 AS identical
FROM crm_calls GROUP BY call_id HAVING count(*) >= 2
