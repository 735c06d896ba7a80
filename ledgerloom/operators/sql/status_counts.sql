-- History rows (sales with a known cashier) in total, completed and refunded.
WITH s AS (SELECT DISTINCT id, user_id, refund_status FROM pos_transactions)
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE refund_status = 'completed')::BIGINT AS completed,
       count(*) FILTER (WHERE refund_status = 'refunded')::BIGINT AS refunded
FROM s JOIN users u ON u.id = s.user_id
