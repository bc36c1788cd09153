WITH chosen AS (
  SELECT deal_id, row_seq, stage, CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
    CASE WHEN mask // 8 % 2 = 1 THEN manager END AS only_manager, CASE WHEN mask // 4 % 2 = 1 THEN stage END AS only_stage,
    CASE WHEN mask // 2 % 2 = 1 THEN source END AS only_source, CASE WHEN mask % 2 = 1 THEN campaign END AS only_campaign
  FROM deal_rows, range(16) o(mask)
  WHERE (mask // 8 % 2 = 0 OR manager IS NOT NULL) AND (mask // 4 % 2 = 0 OR stage IS NOT NULL)
    AND (mask // 2 % 2 = 0 OR source IS NOT NULL) AND (mask % 2 = 0 OR campaign IS NOT NULL)),
d AS (
  SELECT only_manager, only_stage, only_source, only_campaign, deal_id,
    arg_max(stage, row_seq) FILTER (WHERE stage IS NOT NULL) AS stage, COALESCE(max(amount_paid), 0) AS amount_paid
  FROM chosen GROUP BY ALL)
SELECT only_manager AS manager, only_stage AS stage, only_source AS source, only_campaign AS campaign,
  count(*) AS total_leads, count(*) FILTER (WHERE d.stage IS NULL OR d.stage NOT IN ('Lost', 'Payment Done')) AS active,
  count(*) FILTER (WHERE d.stage = 'Lost') AS lost, count(*) FILTER (WHERE d.stage = 'Payment Done' AND amount_paid > 9) AS real_paid,
  count(*) FILTER (WHERE d.stage = 'Payment Done' AND amount_paid <= 9) AS formal_paid,
  COALESCE(avg(amount_paid) FILTER (WHERE d.stage = 'Payment Done' AND amount_paid > 9), 0) AS avg_payment,
  COALESCE(sum(amount_paid) FILTER (WHERE d.stage = 'Payment Done' AND amount_paid > 9), 0) AS total_revenue
FROM d GROUP BY only_manager, only_stage, only_source, only_campaign
