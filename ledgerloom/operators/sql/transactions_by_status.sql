-- History rows under the 'all' tab.
SELECT DISTINCT s.id AS transaction_id, s.refund_status
FROM pos_transactions s JOIN users u ON u.id = s.user_id
