WITH s AS (
  SELECT row_seq, deal_id, stage, modified_time,
    max(modified_time) OVER (PARTITION BY deal_id ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_mod,
    last_value(stage IGNORE NULLS) OVER (PARTITION BY deal_id ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_stage
  FROM deal_rows)
SELECT row_seq, deal_id, (epoch_us(modified_time) - epoch_us(prev_mod)) / 86400e6 AS lag_days, stage,
  COALESCE(stage IS NOT NULL AND (prev_stage IS NULL OR stage <> prev_stage), false) AS changes_stage
FROM s WHERE prev_mod IS NOT NULL AND (epoch_us(modified_time) - epoch_us(prev_mod)) / 86400e6 > 30
