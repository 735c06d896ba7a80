-- Completed sales per stored payment method.
WITH s AS (SELECT DISTINCT id, payment_method, total_amount FROM pos_transactions WHERE refund_status = 'completed')
SELECT payment_method, count(*)::BIGINT AS count, sum(total_amount)::DOUBLE AS total FROM s GROUP BY 1
