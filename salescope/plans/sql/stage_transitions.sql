WITH s AS (
  SELECT deal_id, stage, lag(stage) OVER (PARTITION BY deal_id ORDER BY row_seq) AS prev
  FROM deal_rows WHERE stage IS NOT NULL)
SELECT prev AS from_stage, stage AS to_stage, count(*) AS transitions, count(DISTINCT deal_id) AS deals
FROM s WHERE prev IS NOT NULL AND prev <> stage GROUP BY prev, stage
