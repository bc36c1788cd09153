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
eff AS (
  SELECT COALESCE((SELECT sum(s.spend) FROM spend_layer s WHERE EXISTS (
      SELECT 1 FROM paid p WHERE p.spend_month = s.spend_month AND p.source = s.source
        AND p.campaign = s.campaign)), 0) AS effective_spend,
    COALESCE((SELECT sum(spend) FROM spend_layer), 0) AS total_spend),
sales AS (
  SELECT product, count(DISTINCT contact) AS customers, count(*) AS transactions,
    sum(amount_paid) AS revenue, avg(amount_paid) AS avg_transaction
  FROM d WHERE (COALESCE(is_trial = false AND is_demo_payment = false, false) AND COALESCE(stage = 'Payment Done' AND amount_paid > 9, false)) AND product IS NOT NULL GROUP BY product),
pcr AS (
  SELECT product, source, campaign, sum(amount_paid) AS revenue FROM d
  WHERE (COALESCE(is_trial = false AND is_demo_payment = false, false) AND COALESCE(stage = 'Payment Done' AND amount_paid > 9, false)) AND product IS NOT NULL AND source IS NOT NULL AND campaign IS NOT NULL
  GROUP BY product, source, campaign),
cfs AS (
  SELECT source, campaign,
    CASE WHEN arg_min(spend_text, row_seq) FILTER (WHERE spend_text IS NOT NULL) IS NULL THEN NULL
      ELSE COALESCE(CASE WHEN regexp_matches(arg_min(spend_text, row_seq) FILTER (WHERE spend_text IS NOT NULL), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AND isfinite(TRY_CAST(trim(arg_min(spend_text, row_seq) FILTER (WHERE spend_text IS NOT NULL), ' 	
') AS DOUBLE)) THEN TRY_CAST(trim(arg_min(spend_text, row_seq) FILTER (WHERE spend_text IS NOT NULL), ' 	
') AS DOUBLE) END, 0)
    END AS spend
  FROM r WHERE source IS NOT NULL AND campaign IS NOT NULL GROUP BY source, campaign),
pcs AS (
  SELECT p.product, COALESCE(sum(f.spend), 0) AS product_spend
  FROM pcr p LEFT JOIN cfs f ON p.source = f.source AND p.campaign = f.campaign
  GROUP BY p.product),
alloc0 AS (
  SELECT s.product, s.revenue, COALESCE(w.product_spend, 0) AS product_spend
  FROM sales s LEFT JOIN pcs w ON s.product = w.product),
alloc AS (
  SELECT product, revenue, product_spend,
    CASE WHEN (SELECT sum(product_spend) FROM alloc0) <> 0
      THEN product_spend * ((SELECT effective_spend FROM eff) / (SELECT sum(product_spend) FROM alloc0))
      ELSE revenue / (SELECT sum(revenue) FROM alloc0) * (SELECT effective_spend FROM eff) END
      AS marketing_spend
  FROM alloc0),
pe0 AS (
  SELECT s.*, a.marketing_spend,
    COALESCE(CAST(a.marketing_spend AS DOUBLE) / NULLIF(CAST(s.customers AS DOUBLE), 0), 0) AS cpa, COALESCE(CAST(s.revenue AS DOUBLE) / NULLIF(CAST(s.transactions AS DOUBLE), 0), 0) AS aov,
    COALESCE(CAST(s.transactions AS DOUBLE) / NULLIF(CAST(s.customers AS DOUBLE), 0), 0) AS apc,
    CASE WHEN s.avg_transaction > 2000 THEN 0.15 WHEN s.avg_transaction > 1000 THEN 0.25 ELSE 0.35 END AS cogs_rate
  FROM sales s LEFT JOIN alloc a ON s.product = a.product),
pe1 AS (SELECT *, aov * apc * 1.2 AS ltv, revenue * cogs_rate AS total_cogs FROM pe0),
pe AS (
  SELECT product, customers, transactions, revenue, avg_transaction, marketing_spend, cpa, aov,
    apc, ltv, COALESCE(CAST(ltv AS DOUBLE) / NULLIF(CAST(cpa AS DOUBLE), 0), 0) AS ltv_cac, cogs_rate, total_cogs,
    revenue - total_cogs AS gross_margin, revenue - total_cogs - marketing_spend AS contribution,
    (COALESCE(CAST(revenue - total_cogs - marketing_spend AS DOUBLE) / NULLIF(CAST(marketing_spend AS DOUBLE), 0), 0) * 100) AS roi,
    CASE WHEN COALESCE(CAST(ltv AS DOUBLE) / NULLIF(CAST(cpa AS DOUBLE), 0), 0) > 2 THEN 'High' WHEN COALESCE(CAST(ltv AS DOUBLE) / NULLIF(CAST(cpa AS DOUBLE), 0), 0) > 1 THEN 'Medium' ELSE 'Low' END AS efficiency
  FROM pe1),
pe_ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY roi DESC NULLS LAST, product) AS INTEGER) AS position, *
  FROM pe),
u0 AS (
  SELECT count(*) AS ua, count(*) FILTER (WHERE (COALESCE(is_trial = false AND is_demo_payment = false, false) AND COALESCE(stage = 'Payment Done' AND amount_paid > 9, false))) AS buyers,
    COALESCE(sum(amount_paid) FILTER (WHERE COALESCE(is_trial = false AND is_demo_payment = false, false) AND stage = 'Payment Done'), 0) AS revenue
  FROM d),
u1 AS (SELECT ua, buyers, buyers AS transactions, revenue, CAST((SELECT effective_spend FROM eff) AS DOUBLE) AS ac,
    COALESCE(CAST(revenue AS DOUBLE) / NULLIF(CAST(buyers AS DOUBLE), 0), 0) AS aov FROM u0),
u2 AS (SELECT *, CAST(CASE WHEN aov > 1000 THEN 0.05 ELSE 0.08 END AS DOUBLE) AS cogs_rate FROM u1),
u3 AS (SELECT *, revenue * cogs_rate + (0.02 * aov) * transactions AS total_cogs FROM u2),
u AS (
  SELECT ua, buyers, transactions, revenue, ac, aov, cogs_rate, total_cogs,
    COALESCE(CAST(total_cogs AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0), 0) AS cogs_per_tx,
    COALESCE(CAST(ac AS DOUBLE) / NULLIF(CAST(buyers AS DOUBLE), 0), 0) AS cpa, COALESCE(CAST(transactions AS DOUBLE) / NULLIF(CAST(buyers AS DOUBLE), 0), 0) AS apc,
    (COALESCE(CAST(buyers AS DOUBLE) / NULLIF(CAST(ua AS DOUBLE), 0), 0) * 100) AS c1,
    (aov - COALESCE(CAST(total_cogs AS DOUBLE) / NULLIF(CAST(transactions AS DOUBLE), 0), 0)) * COALESCE(CAST(transactions AS DOUBLE) / NULLIF(CAST(buyers AS DOUBLE), 0), 0) AS cltv,
    COALESCE(CAST(ac AS DOUBLE) / NULLIF(CAST(ua AS DOUBLE), 0), 0) AS ltc, revenue - total_cogs - ac AS cm,
    (COALESCE(CAST(revenue - ac AS DOUBLE) / NULLIF(CAST(ac AS DOUBLE), 0), 0) * 100) AS roi,
    (COALESCE(CAST(revenue - total_cogs AS DOUBLE) / NULLIF(CAST(revenue AS DOUBLE), 0), 0) * 100) AS gm_pct
  FROM u3)
SELECT product, marketing_spend / NULLIF((SELECT effective_spend FROM eff), 0) * 100 AS budget_pct,
  revenue / NULLIF((SELECT revenue FROM u), 0) * 100 AS revenue_pct
FROM pe
