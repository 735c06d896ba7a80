-- Ten product names with the highest line revenue on completed sales.
WITH l AS (SELECT DISTINCT id, transaction_id, product_id, quantity, line_total FROM transaction_lines),
     s AS (SELECT DISTINCT id FROM pos_transactions WHERE refund_status = 'completed')
SELECT p.name, sum(l.quantity)::DOUBLE AS total_sold, sum(l.line_total)::DOUBLE AS total_revenue
FROM l JOIN s ON l.transaction_id = s.id JOIN products p ON p.id = l.product_id
GROUP BY p.name ORDER BY sum(l.line_total) DESC, p.name ASC LIMIT 10
