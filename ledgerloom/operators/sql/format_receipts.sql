-- Printable receipt of each looked-up sale with a known cashier.
WITH sym AS (SELECT coalesce((SELECT CASE WHEN currency_symbol IS NULL OR currency_symbol = '' THEN '₱' ELSE currency_symbol END
                              FROM store_settings WHERE id = 1), '₱') AS s),
     want AS (SELECT DISTINCT transaction_id FROM api_requests WHERE route = 'GET /api/transactions' AND transaction_id IS NOT NULL),
     s AS (SELECT DISTINCT p.id, p.total_amount, p.payment_method, u.username
           FROM pos_transactions p JOIN users u ON u.id = p.user_id WHERE p.id IN (SELECT transaction_id FROM want)),
     l AS (SELECT DISTINCT t.id, t.transaction_id, t.quantity, t.line_total, pr.name
           FROM transaction_lines t JOIN products pr ON pr.id = t.product_id
           WHERE t.transaction_id IN (SELECT transaction_id FROM want)),
     items AS (SELECT transaction_id,
                      string_agg(name || ' x' || rtrim(rtrim(CAST(quantity AS VARCHAR), '0'), '.') || ' — ' || (SELECT s FROM sym)
                                 || CAST(line_total AS VARCHAR), chr(10) ORDER BY id) AS body
               FROM l GROUP BY transaction_id)
SELECT s.id AS transaction_id,
       'Transaction #' || CAST(s.id AS VARCHAR) || chr(10) || 'Cashier: ' || s.username || chr(10)
       || 'Total: ' || sym.s || CAST(s.total_amount AS VARCHAR) || chr(10)
       || 'Payment: ' || upper(coalesce(s.payment_method, ''))
       || coalesce(chr(10) || items.body, '') AS receipt
FROM s LEFT JOIN items ON items.transaction_id = s.id, sym
