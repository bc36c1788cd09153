-- after deal_versions.sql.part
, o AS (
  SELECT m.start, m.start + INTERVAL 1 MONTH AS stop, manager, greatest(valid_from, m.start) AS a,
    least(COALESCE(valid_to, m.start + INTERVAL 1 MONTH), m.start + INTERVAL 1 MONTH) AS b
  FROM v JOIN m ON valid_from < m.start + INTERVAL 1 MONTH AND (valid_to IS NULL OR valid_to > m.start)
  WHERE manager IS NOT NULL AND (stage IS NULL OR stage NOT IN ('Payment Done', 'Lost'))),
levels AS (
  SELECT t.start, t.manager, t.a AS instant, count(*) AS held
  FROM (SELECT DISTINCT start, manager, a FROM o) t
    JOIN o ON o.start = t.start AND o.manager = t.manager AND o.a <= t.a AND o.b > t.a
  GROUP BY ALL),
peaks AS (
  SELECT start, manager, max(held) AS peak_open, arg_max(instant, (held, -epoch_us(instant))) AS peak_at
  FROM levels GROUP BY ALL),
means AS (
  SELECT start, manager, sum((epoch_us(b) - epoch_us(a)) / (epoch_us(stop) - epoch_us(start))) AS avg_open
  FROM o GROUP BY ALL)
SELECT strftime(start, '%Y-%m') AS month, manager, peak_open, peak_at, avg_open
FROM peaks JOIN means USING (start, manager)
