-- after product_tables.sql.part
SELECT * FROM alloc
