-- Stock after the posted checkouts: stored stock minus quantities on their priced lines.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/checkout') WHERE rn = 1),
t AS ({checkout_totals}),
items AS (
  SELECT r.request_id, CAST(json_extract_string(x, '$.product_id') AS DECIMAL(38, 9))::BIGINT AS product_id,
         CAST(round(CAST(json_extract_string(x, '$.quantity') AS DECIMAL(38, 9)), 3) AS DECIMAL(38, 3)) AS q
  FROM r JOIN t USING (request_id), unnest(CAST(json_extract(r.body, '$.items[*]') AS JSON[])) AS u(x)
),
posted AS (
  SELECT t.request_id FROM t JOIN r USING (request_id)
  JOIN ({parse_checkout_documents}) d USING (request_id)
  WHERE r.user_id IN (SELECT id FROM users) AND d.payment_method IN ('cash', 'card', 'ewallet')
    AND t.tax_amount IS NOT NULL AND t.total_amount IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM items i WHERE i.request_id = t.request_id AND i.product_id NOT IN (SELECT id FROM products))
),
sold AS (SELECT product_id, sum(q) AS q FROM items WHERE request_id IN (SELECT request_id FROM posted) GROUP BY product_id)
SELECT p.id, CAST(p.stock_quantity - coalesce(sold.q, 0) AS DECIMAL(10, 3)) AS stock_quantity
FROM products p LEFT JOIN sold ON sold.product_id = p.id
