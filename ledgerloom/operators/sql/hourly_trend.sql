-- Completed sales per UTC hour of day over the 7 days before the latest sale.
WITH s AS (SELECT DISTINCT id, created_at, total_amount FROM pos_transactions
           WHERE refund_status = 'completed'
             AND created_at >= (SELECT max(created_at) FROM pos_transactions) - INTERVAL 7 DAY)
SELECT CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour, count(*)::BIGINT AS transaction_count,
       sum(total_amount)::DOUBLE AS hourly_revenue
FROM s GROUP BY 1 ORDER BY 1
