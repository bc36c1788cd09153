-- after product_tables.sql.part
SELECT CAST(row_number() OVER (ORDER BY marketing_spend DESC NULLS LAST, product) AS INTEGER) AS rank, product, marketing_spend FROM alloc ORDER BY marketing_spend DESC NULLS LAST, product LIMIT 8
