-- Completed sales per UTC weekday (1 = Sunday) and hour.
WITH s AS (SELECT DISTINCT id, created_at, total_amount FROM pos_transactions
           WHERE refund_status = 'completed' AND created_at IS NOT NULL)
SELECT CAST(dayofweek(timezone('UTC', created_at)) + 1 AS INTEGER) AS weekday,
       CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour,
       count(*)::BIGINT AS transaction_count, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM s GROUP BY 1, 2
