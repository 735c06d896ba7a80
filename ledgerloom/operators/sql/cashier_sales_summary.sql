-- Per cashier: completed count and revenue, refunded count and discounts on completed sales.
WITH s AS (SELECT DISTINCT id, user_id, total_amount, discount_amount, refund_status FROM pos_transactions)
SELECT u.id AS user_id, u.username, u.role,
       count(*) FILTER (WHERE s.refund_status = 'completed')::BIGINT AS completed_count,
       CAST(coalesce(sum(s.total_amount) FILTER (WHERE s.refund_status = 'completed'), 0) AS DECIMAL(20,2)) AS completed_revenue,
       count(*) FILTER (WHERE s.refund_status = 'refunded')::BIGINT AS refunded_count,
       CAST(coalesce(sum(s.discount_amount) FILTER (WHERE s.refund_status = 'completed' AND s.discount_amount > 0), 0) AS DECIMAL(20,2)) AS discount_total
FROM s JOIN users u ON u.id = s.user_id GROUP BY u.id, u.username, u.role
