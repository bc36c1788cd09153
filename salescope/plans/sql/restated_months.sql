WITH r AS (
  SELECT *, date_trunc('month', min(created_time) OVER (PARTITION BY deal_id)) AS created FROM deal_rows),
states AS (
  SELECT first, created, deal_id, arg_max(stage, row_seq) FILTER (WHERE stage IS NOT NULL) = 'Payment Done'
      AND max(amount_paid) FILTER (WHERE NOT isnan(amount_paid)) > 9
      AND NOT bool_or(is_trial) AND NOT bool_or(is_demo_payment) AS sale,
    max(amount_paid) FILTER (WHERE NOT isnan(amount_paid)) AS amount
  FROM r, (VALUES (true), (false)) f(first)
  WHERE created IS NOT NULL AND (NOT first OR modified_time < created + INTERVAL 1 MONTH)
  GROUP BY ALL)
SELECT strftime(created, '%Y-%m') AS created_month, count(*) FILTER (WHERE first) AS first_leads,
  count(*) FILTER (WHERE first AND sale) AS first_sales, COALESCE(sum(amount) FILTER (WHERE first AND sale), 0) AS first_revenue,
  count(*) FILTER (WHERE NOT first) AS leads, count(*) FILTER (WHERE NOT first AND sale) AS sales,
  COALESCE(sum(amount) FILTER (WHERE NOT first AND sale), 0) AS revenue
FROM states GROUP BY created
