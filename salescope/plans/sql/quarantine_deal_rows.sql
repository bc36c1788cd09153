SELECT row_seq, deal_id, 'bad_spend' AS reason, spend AS value FROM deal_rows WHERE (spend IS NOT NULL AND CASE WHEN regexp_matches(spend, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(spend, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(spend, ' 	
') AS DOUBLE) END IS NULL)
UNION ALL SELECT row_seq, deal_id, 'bad_impressions', impressions FROM deal_rows WHERE (impressions IS NOT NULL AND CASE WHEN regexp_matches(impressions, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(impressions, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(impressions, ' 	
') AS DOUBLE) END IS NULL)
UNION ALL SELECT row_seq, deal_id, 'bad_clicks', clicks FROM deal_rows WHERE (clicks IS NOT NULL AND CASE WHEN regexp_matches(clicks, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(clicks, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(clicks, ' 	
') AS DOUBLE) END IS NULL)
UNION ALL SELECT row_seq, deal_id, 'bad_sla', sla FROM deal_rows WHERE sla IS NOT NULL AND NOT regexp_matches(sla, '^(\d+ days \d{2}:\d{2}:\d{2}|-\d+ days \+\d{2}:\d{2}:\d{2})$')
UNION ALL SELECT row_seq, deal_id, 'no_created_time', NULL FROM deal_rows WHERE created_time IS NULL
