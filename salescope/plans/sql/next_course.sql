-- after product_tables.sql.part
, bought AS (
  SELECT product, created_time, lead(product) OVER w AS next_product, lead(created_time) OVER w AS next_time
  FROM d WHERE contact IS NOT NULL AND product IS NOT NULL AND created_time IS NOT NULL
    AND stage = 'Payment Done' AND amount_paid > 9 AND NOT is_trial AND NOT is_demo_payment
  WINDOW w AS (PARTITION BY contact ORDER BY created_time, deal_id))
SELECT product, next_product, count(*) AS purchases,
  count(*) / sum(count(*)) OVER (PARTITION BY product) * 100 AS share_pct,
  avg(epoch_us(next_time) - epoch_us(created_time)) / 86400e6 AS avg_days
FROM bought GROUP BY product, next_product
