-- Refunded sales per UTC day of the original sale.
WITH s AS (SELECT DISTINCT id, created_at, total_amount FROM pos_transactions
           WHERE refund_status = 'refunded' AND created_at IS NOT NULL)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS sale_date, count(*)::BIGINT AS refunded_count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS refunded_amount
FROM s GROUP BY 1
