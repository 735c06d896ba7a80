-- Ranks 1 to 10 of the top product names by line revenue on completed sales.
WITH l AS (SELECT DISTINCT id, transaction_id, product_id, line_total FROM transaction_lines),
     s AS (SELECT DISTINCT id FROM pos_transactions WHERE refund_status = 'completed'),
     t AS (SELECT p.name, sum(l.line_total) AS r FROM l JOIN s ON l.transaction_id = s.id JOIN products p ON p.id = l.product_id
           GROUP BY p.name ORDER BY r DESC, p.name LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY r DESC, name) AS INTEGER) AS rank, name, r::DOUBLE AS total_revenue FROM t
