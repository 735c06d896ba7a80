-- Every product name by line revenue of completed sales, ten to a page.
WITH l AS (SELECT DISTINCT id, transaction_id, product_id, quantity, line_total FROM transaction_lines),
     s AS (SELECT DISTINCT id FROM pos_transactions WHERE refund_status = 'completed'),
     n AS (SELECT p.name, sum(l.quantity) AS q, sum(l.line_total) AS r
           FROM l JOIN s ON l.transaction_id = s.id JOIN products p ON p.id = l.product_id GROUP BY p.name),
     k AS (SELECT *, row_number() OVER (ORDER BY r DESC NULLS LAST, name ASC NULLS FIRST) AS rank FROM n)
SELECT (rank + 9) // 10 AS page, rank, name, q AS total_sold, r AS total_revenue FROM k
