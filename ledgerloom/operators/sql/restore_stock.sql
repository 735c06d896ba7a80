-- Stock raised by every line of the sales whose refund is accepted.
WITH acc AS (SELECT DISTINCT transaction_id FROM ({post_refund_requests}) WHERE outcome = 'accepted'),
     l AS (SELECT DISTINCT id, transaction_id, product_id, quantity FROM transaction_lines),
     back AS (SELECT product_id, sum(quantity) AS q FROM l WHERE transaction_id IN (SELECT transaction_id FROM acc) GROUP BY 1)
SELECT p.id, CAST(p.stock_quantity + coalesce(back.q, 0) AS DECIMAL(10, 3)) AS stock_quantity
FROM products p LEFT JOIN back ON back.product_id = p.id
