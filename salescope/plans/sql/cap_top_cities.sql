WITH g AS (
  SELECT city, country_iso2, CASE country_iso2 WHEN 'AE' THEN 'UAE' WHEN 'US' THEN 'USA' WHEN 'GB' THEN 'UK'
      WHEN 'CZ' THEN 'Czech Republic' WHEN 'DE' THEN 'Germany' WHEN 'AT' THEN 'Austria'
      WHEN 'SK' THEN 'Slovakia' WHEN 'PL' THEN 'Poland' WHEN 'ME' THEN 'Montenegro'
      WHEN 'RS' THEN 'Serbia' WHEN 'NL' THEN 'Netherlands' WHEN 'HU' THEN 'Hungary'
      WHEN 'FR' THEN 'France' WHEN 'LV' THEN 'Latvia' WHEN 'IL' THEN 'Israel'
      WHEN 'TH' THEN 'Thailand' WHEN 'BE' THEN 'Belgium' WHEN 'MD' THEN 'Moldova'
      WHEN 'RU' THEN 'Russia' WHEN 'UA' THEN 'Ukraine' WHEN 'BY' THEN 'Belarus'
      WHEN 'KZ' THEN 'Kazakhstan' WHEN 'RO' THEN 'Romania' WHEN 'BG' THEN 'Bulgaria'
      WHEN 'IT' THEN 'Italy' WHEN 'ES' THEN 'Spain' WHEN 'CH' THEN 'Switzerland'
      WHEN 'DK' THEN 'Denmark' WHEN 'SE' THEN 'Sweden' WHEN 'NO' THEN 'Norway'
      WHEN 'FI' THEN 'Finland' ELSE 'Other countries' END AS country,
    lat, lng, created_month, language_level, top_source, deal_count, success_count,
    CASE WHEN isnan(avg_amount) THEN NULL ELSE avg_amount END AS avg_amount,
    CASE WHEN isnan(avg_amount) THEN NULL ELSE avg_amount END * success_count AS revenue,
    CASE WHEN deal_count = 0 THEN 0.0 ELSE success_count / deal_count * 100 END AS success_rate
  FROM geo_deals),
gc_top AS (
  SELECT city FROM g WHERE city IS NOT NULL GROUP BY city
  ORDER BY sum(deal_count) DESC, city ASC LIMIT 500),
gc AS (
  SELECT * FROM g
  WHERE (SELECT count(*) FROM g) <= 500 OR city IN (SELECT city FROM gc_top))
SELECT city, country, lat, lng, created_month, language_level, top_source, deal_count, success_count, avg_amount, revenue, success_rate FROM gc
