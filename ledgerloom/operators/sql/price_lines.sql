-- Priced lines of each valid checkout whose items all fit their columns, one per item in body order.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/checkout') WHERE rn = 1),
valid AS (SELECT v.request_id, r.body FROM ({parse_checkout_documents}) v JOIN r USING (request_id) WHERE v.valid),
items AS (
  SELECT request_id, CAST(u.pos AS INTEGER) AS position,
         CAST(CAST(json_extract_string(u.x, '$.product_id') AS DECIMAL(38, 9)) AS BIGINT) AS product_id,
         round(CAST(json_extract_string(u.x, '$.quantity') AS DECIMAL(38, 9)), 3) AS q,
         round(CAST(json_extract_string(u.x, '$.unit_price') AS DECIMAL(38, 9)), 2) AS p,
         coalesce(json_extract_string(u.x, '$.tax_type'), 'standard') AS tax_type
  FROM valid, unnest(CAST(json_extract(body, '$.items[*]') AS JSON[])) WITH ORDINALITY AS u(x, pos)
),
lined AS (SELECT *, round(q * p, 2) AS lt FROM items),
ok AS (SELECT request_id FROM lined GROUP BY request_id
       HAVING bool_and(abs(q) < 10000000 AND abs(p) < 100000000 AND abs(lt) < 100000000))
SELECT request_id, position, product_id, CAST(q AS DECIMAL(10, 3)) AS quantity, CAST(p AS DECIMAL(10, 2)) AS unit_price,
       tax_type, CAST(lt AS DECIMAL(10, 2)) AS line_total
FROM lined WHERE request_id IN (SELECT request_id FROM ok)
