-- Per product and UTC sale day: quantity sold, quantity refunded and net.
WITH s AS (SELECT DISTINCT id, created_at, refund_status FROM pos_transactions),
     l AS (SELECT DISTINCT id, transaction_id, product_id, quantity FROM transaction_lines WHERE product_id IS NOT NULL)
SELECT l.product_id, CAST(timezone('UTC', s.created_at) AS DATE) AS movement_date,
       CAST(sum(l.quantity) AS DECIMAL(20,3)) AS sold,
       CAST(sum(CASE WHEN s.refund_status = 'refunded' THEN l.quantity ELSE 0 END) AS DECIMAL(20,3)) AS refunded,
       CAST(sum(l.quantity) - sum(CASE WHEN s.refund_status = 'refunded' THEN l.quantity ELSE 0 END) AS DECIMAL(21,3)) AS net
FROM l JOIN s ON s.id = l.transaction_id GROUP BY 1, 2
