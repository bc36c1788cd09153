-- after deal_versions.sql.part
, c AS (
  SELECT DISTINCT call_id, deal_id, manager,
    TRY_CAST(replace(trim(call_start), 'T', ' ') AS TIMESTAMP) AS call_start
  FROM crm_calls
  WHERE duration_s >= 3 AND NOT isnan(duration_s) AND regexp_matches(call_start, '^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\s*$')),
found AS (
  SELECT v.deal_id, v.version, max(struct_pack(call_start := c.call_start, call_id := c.call_id, caller := c.manager)) AS call
  FROM v JOIN c ON c.deal_id = v.deal_id AND c.call_start <= v.valid_from GROUP BY ALL)
SELECT v.deal_id, valid_from AS changed_at, old_stage, stage AS new_stage, call.call_id AS call_id,
  call.call_start AS call_start, call.caller AS caller,
  (epoch_us(valid_from) - epoch_us(call.call_start)) / 3600e6 AS hours
FROM v LEFT JOIN found ON found.deal_id = v.deal_id AND found.version = v.version
WHERE v.version > 1 AND stage IS DISTINCT FROM old_stage
