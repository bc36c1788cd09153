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
fv AS (SELECT DISTINCT 'deals_manager' AS facet, manager AS value FROM deal_rows WHERE manager IS NOT NULL
UNION ALL SELECT DISTINCT 'deals_stage' AS facet, stage AS value FROM deal_rows WHERE stage IS NOT NULL
UNION ALL SELECT DISTINCT 'deals_source' AS facet, source AS value FROM deal_rows WHERE source IS NOT NULL
UNION ALL SELECT DISTINCT 'deals_campaign' AS facet, campaign AS value FROM deal_rows WHERE campaign IS NOT NULL
UNION ALL SELECT DISTINCT 'marketing_education_type' AS facet, education_type AS value FROM deal_rows WHERE education_type IS NOT NULL
UNION ALL SELECT DISTINCT 'calls_manager' AS facet, manager AS value FROM crm_calls WHERE manager IS NOT NULL
UNION ALL SELECT DISTINCT 'calls_type' AS facet, call_type AS value FROM crm_calls WHERE call_type IS NOT NULL
UNION ALL SELECT DISTINCT 'geo_country' AS facet, country AS value FROM g WHERE country IS NOT NULL
UNION ALL SELECT DISTINCT 'geo_level' AS facet, language_level AS value FROM g WHERE language_level IS NOT NULL
UNION ALL SELECT DISTINCT 'geo_source' AS facet, top_source AS value FROM g WHERE top_source IS NOT NULL
UNION ALL SELECT DISTINCT 'geo_month' AS facet, created_month AS value FROM g WHERE created_month IS NOT NULL)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE C) AS INTEGER) AS position FROM fv
