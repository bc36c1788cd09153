-- after product_tables.sql.part
, touches AS (
  SELECT s.deal_id AS sale, s.amount_paid, t.campaign, count(*) OVER (PARTITION BY s.deal_id) AS held,
    row_number() OVER (PARTITION BY s.deal_id ORDER BY t.created_time, t.deal_id) AS place
  FROM d s JOIN d t ON t.contact = s.contact AND t.created_time <= s.created_time
  WHERE t.campaign IS NOT NULL AND s.stage = 'Payment Done' AND s.amount_paid > 9 AND NOT s.is_trial AND NOT s.is_demo_payment)
SELECT campaign, count(DISTINCT sale) AS sales, sum(CASE WHEN place = 1 THEN amount_paid ELSE 0 END) AS first_touch,
  sum(CASE WHEN place = held THEN amount_paid ELSE 0 END) AS last_touch, sum(amount_paid / held) AS shared
FROM touches GROUP BY campaign
