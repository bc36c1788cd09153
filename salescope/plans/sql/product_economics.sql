-- after product_tables.sql.part
SELECT position, product, customers, transactions, revenue, avg_transaction, marketing_spend, cpa, aov, apc, ltv, ltv_cac, cogs_rate, total_cogs, gross_margin, contribution, roi, efficiency FROM pe_ranked
