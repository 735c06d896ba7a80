-- The first page (10 rows) of the history under the 'all' tab.
WITH h AS (SELECT DISTINCT s.id, s.created_at, s.refund_status FROM pos_transactions s JOIN users u ON u.id = s.user_id)
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC)::BIGINT AS position, id AS transaction_id, refund_status
FROM h ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
