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
spend_layer AS (
  SELECT spend_month, source, campaign, sum(impressions) AS impressions, sum(clicks) AS clicks, avg(spend) AS spend
  FROM r WHERE spend_month IS NOT NULL AND source IS NOT NULL AND campaign IS NOT NULL
  GROUP BY spend_month, source, campaign),
paid AS (
  SELECT deal_id,
    arg_min(contact, row_seq) FILTER (WHERE contact IS NOT NULL) AS contact,
    arg_min(product, row_seq) FILTER (WHERE product IS NOT NULL) AS product,
    arg_min(education_type, row_seq) FILTER (WHERE education_type IS NOT NULL) AS education_type,
    arg_min(source, row_seq) FILTER (WHERE source IS NOT NULL) AS source,
    arg_min(campaign, row_seq) FILTER (WHERE campaign IS NOT NULL) AS campaign,
    arg_min(spend_month, row_seq) FILTER (WHERE spend_month IS NOT NULL) AS spend_month,
    sum(amount_paid) AS paid
  FROM r WHERE stage = 'Payment Done' AND amount_paid > 0 GROUP BY deal_id),
sales AS (SELECT spend_month, source, campaign, sum(paid) AS revenue, count(DISTINCT contact) AS buyers, count(DISTINCT deal_id) AS deals
  FROM paid WHERE spend_month IS NOT NULL AND source IS NOT NULL AND campaign IS NOT NULL GROUP BY spend_month, source, campaign)
SELECT COALESCE(s.spend_month, t.spend_month) AS spend_month, COALESCE(s.source, t.source) AS source,
  COALESCE(s.campaign, t.campaign) AS campaign, COALESCE(s.spend, 0) AS spend,
  COALESCE(t.revenue, 0) AS revenue, COALESCE(t.buyers, 0) AS buyers, COALESCE(t.deals, 0) AS deals,
  COALESCE(t.revenue, 0) / NULLIF(COALESCE(s.spend, 0), 0) AS roas
FROM spend_layer s FULL OUTER JOIN sales t
  ON s.spend_month = t.spend_month AND s.source = t.source AND s.campaign = t.campaign
