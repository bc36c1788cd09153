WITH r AS (
  SELECT row_seq, deal_id, created_time, strftime(created_time, '%Y-%m') AS created_month,
    modified_time, closing_date, manager, contact, stage, source, campaign, product,
    education_type, CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
    CASE WHEN isnan(offer_total) THEN NULL ELSE offer_total END AS offer_total,
    is_trial, is_demo_payment, has_payment, closing_type,
    CASE WHEN regexp_matches(sla, '^(\d+ days \d{2}:\d{2}:\d{2}|-\d+ days \+\d{2}:\d{2}:\d{2})$') THEN (CAST(regexp_extract(sla, '^(-?\d+)', 1) AS DOUBLE) * 86400 + CAST(regexp_extract(sla, '(\d{2}):(\d{2}):(\d{2})$', 1) AS DOUBLE) * 3600 + CAST(regexp_extract(sla, '(\d{2}):(\d{2}):(\d{2})$', 2) AS DOUBLE) * 60 + CAST(regexp_extract(sla, '(\d{2}):(\d{2}):(\d{2})$', 3) AS DOUBLE)) / 3600 END AS sla_hours,
    spend_month, spend AS spend_text, COALESCE(CASE WHEN regexp_matches(spend, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(spend, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(spend, ' 	
') AS DOUBLE) END, 0) AS spend,
    COALESCE(CASE WHEN regexp_matches(impressions, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(impressions, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(impressions, ' 	
') AS DOUBLE) END, 0) AS impressions, COALESCE(CASE WHEN regexp_matches(clicks, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(clicks, ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(clicks, ' 	
') AS DOUBLE) END, 0) AS clicks,
    COALESCE(amount_paid > 9 AND NOT is_trial AND NOT is_demo_payment, false) AS is_real_paid
  FROM deal_rows)
SELECT row_seq, deal_id, created_time, created_month, closing_date, manager, contact, stage, source, campaign, product, education_type, amount_paid, offer_total, is_trial, is_demo_payment, has_payment, closing_type, sla_hours, spend_month, spend_text, spend, impressions, clicks, is_real_paid FROM r
