-- Line revenue and quantity of completed sales per category name.
WITH l AS (SELECT DISTINCT id, transaction_id, product_id, quantity, line_total FROM transaction_lines),
     s AS (SELECT DISTINCT id FROM pos_transactions WHERE refund_status = 'completed')
SELECT c.name AS category_name, count(*)::BIGINT AS line_count,
       CAST(sum(l.quantity) AS DECIMAL(20,3)) AS quantity, CAST(sum(l.line_total) AS DECIMAL(20,2)) AS revenue
FROM l JOIN s ON l.transaction_id = s.id JOIN products p ON p.id = l.product_id
LEFT JOIN categories c ON c.id = p.category_id GROUP BY 1
