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
  FROM deal_rows),
d0 AS (
  SELECT deal_id,
    arg_max(stage, row_seq) FILTER (WHERE stage IS NOT NULL) AS stage,
    arg_min(manager, row_seq) FILTER (WHERE manager IS NOT NULL) AS manager, arg_min(contact, row_seq) FILTER (WHERE contact IS NOT NULL) AS contact, arg_min(source, row_seq) FILTER (WHERE source IS NOT NULL) AS source, arg_min(campaign, row_seq) FILTER (WHERE campaign IS NOT NULL) AS campaign,
    arg_min(product, row_seq) FILTER (WHERE product IS NOT NULL) AS product, arg_min(education_type, row_seq) FILTER (WHERE education_type IS NOT NULL) AS education_type, arg_min(closing_type, row_seq) FILTER (WHERE closing_type IS NOT NULL) AS closing_type,
    COALESCE(max(amount_paid), 0) AS amount_paid, COALESCE(max(offer_total), 0) AS offer_total,
    bool_or(is_trial) AS is_trial, bool_or(is_demo_payment) AS is_demo_payment,
    bool_or(has_payment) AS has_payment, max(sla_hours) AS sla_hours,
    max(closing_date) AS closing_date, min(created_time) AS created_time
  FROM r GROUP BY deal_id),
d AS (
  SELECT *, strftime(created_time, '%Y-%m') AS created_month,
    COALESCE(amount_paid > 9, false) AS is_real_payment,
    COALESCE(amount_paid BETWEEN 0 AND 9, false) AS is_demo,
    COALESCE(stage = 'Payment Done' AND amount_paid > 9 AND NOT COALESCE(is_trial, false), false) AS is_won,
    COALESCE(stage = 'Lost', false) AS is_lost,
    (stage IS NULL OR stage NOT IN ('Lost', 'Payment Done')) AS is_active
  FROM d0)
SELECT deal_id, stage, manager, contact, source, campaign, product, education_type, closing_type, amount_paid, offer_total, is_trial, is_demo_payment, has_payment, sla_hours, closing_date, created_time, created_month, is_real_payment, is_demo, is_won, is_lost, is_active FROM d
