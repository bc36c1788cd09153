WITH counted AS (
  SELECT 'manager' AS field, manager AS value, count(*) AS n FROM deal_rows GROUP BY ALL
  UNION ALL SELECT 'source', source, count(*) FROM deal_rows GROUP BY ALL
  UNION ALL SELECT 'campaign', campaign, count(*) FROM deal_rows GROUP BY ALL
  UNION ALL SELECT 'product', product, count(*) FROM deal_rows GROUP BY ALL
  UNION ALL SELECT 'manager', manager, count(DISTINCT call_id) FROM crm_calls GROUP BY ALL
), spellings AS (
  SELECT field, value, sum(n)::BIGINT AS rows FROM counted WHERE value IS NOT NULL GROUP BY ALL
)
SELECT field, value, rows, first_value(value) OVER (
  PARTITION BY field, lower(trim(regexp_replace(value, '\s+', ' ', 'g'))) ORDER BY rows DESC, value) AS unified
FROM spellings
