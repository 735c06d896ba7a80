-- Sales created in the 30 days before the latest sale, any status.
SELECT DISTINCT id, created_at, refund_status FROM pos_transactions
WHERE created_at >= (SELECT max(created_at) FROM pos_transactions) - INTERVAL 30 DAY
