-- after product_tables.sql.part
, m AS (
  SELECT *, TRY_CAST(spend_month || '-01' AS DATE) AS start FROM spend_layer WHERE regexp_matches(spend_month, '^\d{4}-(0[1-9]|1[0-2])$')),
past AS (
  SELECT m.spend_month, m.source, m.campaign, count(p.spend) AS months, median(p.spend) AS usual, list(p.spend) AS spends
  FROM m LEFT JOIN m p ON p.source = m.source AND p.campaign = m.campaign
    AND p.start < m.start AND p.start >= m.start - INTERVAL 6 MONTH
  GROUP BY ALL),
known AS (
  SELECT spend_month, source, campaign, months, CASE WHEN months >= 3 THEN usual END AS usual,
    CASE WHEN months >= 3 THEN list_median(list_transform(spends, lambda x: abs(x - usual))) END AS spread
  FROM past)
SELECT spend_month, source, campaign, spend, months, usual, spread,
  COALESCE(abs(spend - usual) > 3 * 1.4826 * spread AND abs(spend - usual) > 0.1 * usual, false) AS unusual
FROM m JOIN known USING (spend_month, source, campaign)
