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
  FROM d0),
dk AS (SELECT count(*) AS total_leads,
  count(*) FILTER (WHERE is_active) AS active,
  COALESCE(count(*) FILTER (WHERE is_active) / NULLIF(count(*), 0) * 100, 0) AS active_pct,
  count(*) FILTER (WHERE stage = 'Lost') AS lost,
  COALESCE(count(*) FILTER (WHERE stage = 'Lost') / NULLIF(count(*), 0) * 100, 0) AS lost_pct,
  count(*) FILTER (WHERE stage = 'Payment Done' AND amount_paid > 9) AS real_paid,
  COALESCE(count(*) FILTER (WHERE stage = 'Payment Done' AND amount_paid > 9) / NULLIF(count(*), 0) * 100, 0) AS real_paid_pct,
  count(*) FILTER (WHERE stage = 'Payment Done' AND amount_paid <= 9) AS formal_paid,
  COALESCE(count(*) FILTER (WHERE stage = 'Payment Done' AND amount_paid <= 9) / NULLIF(count(*), 0) * 100, 0) AS formal_paid_pct,
  COALESCE(avg(amount_paid) FILTER (WHERE stage = 'Payment Done' AND amount_paid > 9), 0) AS avg_payment,
  COALESCE(sum(amount_paid) FILTER (WHERE stage = 'Payment Done' AND amount_paid > 9), 0) AS total_revenue
FROM d),
bm AS (SELECT created_month, count(*) AS deals FROM d WHERE COALESCE(is_trial = false AND is_demo_payment = false, false) GROUP BY created_month),
f AS (
  SELECT count(*) AS c1, count(*) FILTER (WHERE is_active) AS c2,
    count(*) FILTER (WHERE stage = 'Lost') AS c3,
    count(*) FILTER (WHERE stage = 'Payment Done' OR amount_paid > 0 OR is_trial OR is_demo_payment) AS c4
  FROM d),
fs AS (
  SELECT 1 AS step, 'Awareness' AS stage_group, c1 AS count, round_even(c1 / NULLIF(c1, 0) * 100 * 10, 0) / 10 AS percent_total, 100.0 AS percent_step FROM f
  UNION ALL SELECT 2, 'Consideration', c2, round_even(c2 / NULLIF(c1, 0) * 100 * 10, 0) / 10, round_even(c2 / NULLIF(c1, 0) * 100 * 10, 0) / 10 FROM f
  UNION ALL SELECT 3, 'Lost', c3, round_even(c3 / NULLIF(c1, 0) * 100 * 10, 0) / 10, round_even(c3 / NULLIF(c2, 0) * 100 * 10, 0) / 10 FROM f
  UNION ALL SELECT 4, 'Conversion', c4, round_even(c4 / NULLIF(c1, 0) * 100 * 10, 0) / 10, round_even(c4 / NULLIF(c3, 0) * 100 * 10, 0) / 10 FROM f),
ts AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, source) AS INTEGER) AS rank, source, count(*) AS deals
  FROM d WHERE COALESCE(is_trial = false AND is_demo_payment = false, false) AND source IS NOT NULL GROUP BY source
  ORDER BY deals DESC, source LIMIT 15),
mp AS (
  SELECT manager, count(*) AS total_deals,
    count(*) FILTER (WHERE stage = 'Payment Done' AND COALESCE(amount_paid, 0) > 9) AS real_wins,
    count(*) FILTER (WHERE stage = 'Lost') AS lost,
    avg(sla_hours) AS avg_sla_hours, avg(amount_paid) AS avg_amount,
    round_even((count(*) FILTER (WHERE stage = 'Payment Done' AND COALESCE(amount_paid, 0) > 9)) / count(*) * 100 * 10, 0) / 10 AS win_rate
  FROM r WHERE manager IS NOT NULL GROUP BY manager),
ml AS (
  SELECT CAST(row_number() OVER (ORDER BY win_rate DESC NULLS LAST, manager) AS INTEGER) AS position, *
  FROM mp)
SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'total_leads' AS metric, CAST(total_leads AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'active' AS metric, CAST(active AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'active_pct' AS metric, CAST(active_pct AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'lost' AS metric, CAST(lost AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'lost_pct' AS metric, CAST(lost_pct AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'real_paid' AS metric, CAST(real_paid AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'real_paid_pct' AS metric, CAST(real_paid_pct AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'formal_paid' AS metric, CAST(formal_paid AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'formal_paid_pct' AS metric, CAST(formal_paid_pct AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'avg_payment' AS metric, CAST(avg_payment AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'kpis' AS section, CAST('all' AS VARCHAR) AS key, 'total_revenue' AS metric, CAST(total_revenue AS DOUBLE) AS value FROM dk
UNION ALL SELECT 'by_month' AS section, CAST(created_month AS VARCHAR) AS key, 'deals' AS metric, CAST(deals AS DOUBLE) AS value FROM bm
UNION ALL SELECT 'funnel' AS section, CAST(stage_group AS VARCHAR) AS key, 'count' AS metric, CAST(count AS DOUBLE) AS value FROM fs
UNION ALL SELECT 'funnel' AS section, CAST(stage_group AS VARCHAR) AS key, 'percent_total' AS metric, CAST(percent_total AS DOUBLE) AS value FROM fs
UNION ALL SELECT 'funnel' AS section, CAST(stage_group AS VARCHAR) AS key, 'percent_step' AS metric, CAST(percent_step AS DOUBLE) AS value FROM fs
UNION ALL SELECT 'top_sources' AS section, CAST(source AS VARCHAR) AS key, 'rank' AS metric, CAST(rank AS DOUBLE) AS value FROM ts
UNION ALL SELECT 'top_sources' AS section, CAST(source AS VARCHAR) AS key, 'deals' AS metric, CAST(deals AS DOUBLE) AS value FROM ts
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'position' AS metric, CAST(position AS DOUBLE) AS value FROM ml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'total_deals' AS metric, CAST(total_deals AS DOUBLE) AS value FROM ml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'real_wins' AS metric, CAST(real_wins AS DOUBLE) AS value FROM ml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'lost' AS metric, CAST(lost AS DOUBLE) AS value FROM ml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'avg_sla_hours' AS metric, CAST(avg_sla_hours AS DOUBLE) AS value FROM ml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'avg_amount' AS metric, CAST(avg_amount AS DOUBLE) AS value FROM ml
UNION ALL SELECT 'managers' AS section, CAST(manager AS VARCHAR) AS key, 'win_rate' AS metric, CAST(win_rate AS DOUBLE) AS value FROM ml
