-- Header, cashier and product-named lines (by line id) of each looked-up sale with a known cashier.
WITH want AS (SELECT DISTINCT transaction_id FROM api_requests WHERE route = 'GET /api/transactions' AND transaction_id IS NOT NULL),
     s AS (SELECT DISTINCT p.id, p.subtotal, p.tax_amount, p.total_amount, p.payment_method, p.created_at, p.refund_status,
                  u.username AS cashier
           FROM pos_transactions p JOIN users u ON u.id = p.user_id WHERE p.id IN (SELECT transaction_id FROM want)),
     l AS (SELECT DISTINCT t.id, t.transaction_id, t.quantity, t.unit_price, t.line_total, pr.name, t.product_id
           FROM transaction_lines t JOIN products pr ON pr.id = t.product_id
           WHERE t.transaction_id IN (SELECT transaction_id FROM want)),
     items AS (SELECT transaction_id,
                      list({'quantity': quantity, 'unit_price': unit_price, 'line_total': line_total,
                            'product_name': name, 'product_id': product_id} ORDER BY id) AS items
               FROM l GROUP BY transaction_id)
SELECT s.id AS transaction_id, s.subtotal, s.tax_amount, s.total_amount, s.payment_method, s.created_at, s.refund_status,
       s.cashier, coalesce(items.items, []) AS items
FROM s LEFT JOIN items ON items.transaction_id = s.id
