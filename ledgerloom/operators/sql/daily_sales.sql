-- Completed sales per UTC day over the 30 days before the latest sale.
WITH s AS (SELECT DISTINCT id, created_at, total_amount FROM pos_transactions
           WHERE refund_status = 'completed'
             AND created_at >= (SELECT max(created_at) FROM pos_transactions) - INTERVAL 30 DAY)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS sale_date, count(*)::BIGINT AS transaction_count,
       sum(total_amount)::DOUBLE AS daily_revenue
FROM s GROUP BY 1 ORDER BY 1
