SELECT 'row_seq' AS column_name, count(*) AS rows, count(*) - count(row_seq) AS nulls, count(DISTINCT row_seq) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'deal_id' AS column_name, count(*) AS rows, count(*) - count(deal_id) AS nulls, count(DISTINCT deal_id) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'created_time' AS column_name, count(*) AS rows, count(*) - count(created_time) AS nulls, count(DISTINCT created_time) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'modified_time' AS column_name, count(*) AS rows, count(*) - count(modified_time) AS nulls, count(DISTINCT modified_time) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'closing_date' AS column_name, count(*) AS rows, count(*) - count(closing_date) AS nulls, count(DISTINCT closing_date) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'manager' AS column_name, count(*) AS rows, count(*) - count(manager) AS nulls, count(DISTINCT manager) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'contact' AS column_name, count(*) AS rows, count(*) - count(contact) AS nulls, count(DISTINCT contact) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'stage' AS column_name, count(*) AS rows, count(*) - count(stage) AS nulls, count(DISTINCT stage) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'source' AS column_name, count(*) AS rows, count(*) - count(source) AS nulls, count(DISTINCT source) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'campaign' AS column_name, count(*) AS rows, count(*) - count(campaign) AS nulls, count(DISTINCT campaign) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'product' AS column_name, count(*) AS rows, count(*) - count(product) AS nulls, count(DISTINCT product) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'education_type' AS column_name, count(*) AS rows, count(*) - count(education_type) AS nulls, count(DISTINCT education_type) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'amount_paid' AS column_name, count(*) AS rows, count(*) - count(amount_paid) AS nulls, count(DISTINCT amount_paid) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'offer_total' AS column_name, count(*) AS rows, count(*) - count(offer_total) AS nulls, count(DISTINCT offer_total) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'is_trial' AS column_name, count(*) AS rows, count(*) - count(is_trial) AS nulls, count(DISTINCT is_trial) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'is_demo_payment' AS column_name, count(*) AS rows, count(*) - count(is_demo_payment) AS nulls, count(DISTINCT is_demo_payment) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'has_payment' AS column_name, count(*) AS rows, count(*) - count(has_payment) AS nulls, count(DISTINCT has_payment) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'closing_type' AS column_name, count(*) AS rows, count(*) - count(closing_type) AS nulls, count(DISTINCT closing_type) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'sla' AS column_name, count(*) AS rows, count(*) - count(sla) AS nulls, count(DISTINCT sla) AS distinct_values, count(*) FILTER (WHERE sla IS NOT NULL AND NOT regexp_matches(sla, '^(\d+ days \d{2}:\d{2}:\d{2}|-\d+ days \+\d{2}:\d{2}:\d{2})$')) AS unreadable FROM deal_rows
UNION ALL SELECT 'spend_month' AS column_name, count(*) AS rows, count(*) - count(spend_month) AS nulls, count(DISTINCT spend_month) AS distinct_values, 0 AS unreadable FROM deal_rows
UNION ALL SELECT 'spend' AS column_name, count(*) AS rows, count(*) - count(spend) AS nulls, count(DISTINCT spend) AS distinct_values, count(*) FILTER (WHERE (spend IS NOT NULL AND CASE WHEN regexp_matches(spend, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(spend, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(spend, ' 	
') AS DOUBLE) END IS NULL)) AS unreadable FROM deal_rows
UNION ALL SELECT 'impressions' AS column_name, count(*) AS rows, count(*) - count(impressions) AS nulls, count(DISTINCT impressions) AS distinct_values, count(*) FILTER (WHERE (impressions IS NOT NULL AND CASE WHEN regexp_matches(impressions, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(impressions, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(impressions, ' 	
') AS DOUBLE) END IS NULL)) AS unreadable FROM deal_rows
UNION ALL SELECT 'clicks' AS column_name, count(*) AS rows, count(*) - count(clicks) AS nulls, count(DISTINCT clicks) AS distinct_values, count(*) FILTER (WHERE (clicks IS NOT NULL AND CASE WHEN regexp_matches(clicks, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(clicks, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(clicks, ' 	
') AS DOUBLE) END IS NULL)) AS unreadable FROM deal_rows
