-- after deal_versions.sql.part
SELECT deal_id, version, valid_from, valid_to, stage, manager, amount_paid FROM v
