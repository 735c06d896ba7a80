-- Completed sales of all time: count, revenue, average sale and tax.
WITH s AS (SELECT DISTINCT id, total_amount, tax_amount FROM pos_transactions WHERE refund_status = 'completed')
SELECT count(*)::BIGINT AS transaction_count,
       coalesce(sum(total_amount)::DOUBLE, 0.0) AS revenue,
       CASE WHEN count(*) > 0 THEN sum(total_amount)::DOUBLE / count(*) ELSE 0.0 END AS average_sale,
       coalesce(sum(tax_amount)::DOUBLE, 0.0) AS total_tax
FROM s
