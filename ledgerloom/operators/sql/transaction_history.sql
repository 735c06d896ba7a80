-- Every sale with a known cashier, newest first (null times first), ties by id descending.
WITH s AS (SELECT DISTINCT * FROM pos_transactions)
SELECT s.id AS transaction_id,
       strftime(timezone('UTC', s.created_at), '%Y-%m-%d %H:%M:%S')
         || CASE WHEN microsecond(s.created_at) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(s.created_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS date,
       s.subtotal::DOUBLE AS subtotal, s.discount_amount::DOUBLE AS discount, s.tax_amount::DOUBLE AS tax,
       s.total_amount::DOUBLE AS total, s.payment_method, s.refund_status, u.username AS cashier
FROM s JOIN users u ON u.id = s.user_id
ORDER BY s.created_at DESC NULLS FIRST, s.id DESC
