WITH g AS (
  SELECT row_number() OVER () AS id, city, lat, lng, deal_count, success_count,
    CASE WHEN isnan(avg_amount) THEN NULL ELSE avg_amount END * success_count AS revenue,
    COALESCE(NOT isnan(lat) AND NOT isnan(lng) AND abs(lat) <= 90 AND abs(lng) <= 180, false) AS usable
  FROM geo_deals),
largest AS (
  SELECT city FROM g WHERE city IS NOT NULL GROUP BY city ORDER BY sum(deal_count) DESC, city LIMIT 500),
pairs AS (
  SELECT g.id, c.city, 2 * 6371 * asin(least(1, sqrt(sin(radians(g.lat - c.lat) / 2) ** 2
      + cos(radians(g.lat)) * cos(radians(c.lat)) * sin(radians(g.lng - c.lng) / 2) ** 2))) AS km
  FROM g, (SELECT DISTINCT city, lat, lng FROM g WHERE usable AND city IN (FROM largest)) c
  WHERE g.usable AND (g.city IS NULL OR g.city NOT IN (FROM largest))),
nearest AS (
  SELECT id, min(struct_pack(km := km, city := city)) AS best FROM pairs GROUP BY id),
placed AS (
  SELECT g.*, CASE WHEN g.city IN (FROM largest) THEN g.city ELSE best.city END AS centre,
    CASE WHEN g.city IN (FROM largest) THEN 0 ELSE best.km END AS km
  FROM g LEFT JOIN nearest USING (id))
SELECT centre, count(DISTINCT city) AS towns, sum(deal_count) AS deals, sum(success_count) AS successes,
  COALESCE(sum(revenue), 0) AS revenue,
  CASE WHEN sum(deal_count) = 0 THEN 0 ELSE sum(success_count) / sum(deal_count) * 100 END AS conversion_pct, max(km) AS farthest_km
FROM placed GROUP BY centre
