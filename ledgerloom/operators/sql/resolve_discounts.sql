-- The till's discount per valid checkout whose items fit: percentage or fixed, capped at the subtotal.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/checkout') WHERE rn = 1),
b AS ({basket_subtotals}),
d AS (SELECT b.request_id, b.subtotal,
             json_extract_string(r.body, '$.discount_type') AS dtype,
             coalesce(CAST(json_extract_string(r.body, '$.discount_value') AS DECIMAL(38, 9)), 0) AS v
      FROM b JOIN r USING (request_id))
SELECT request_id, CAST(least(
         CASE WHEN v <= 0 THEN 0
              WHEN dtype = 'percentage' THEN subtotal * v / 100
              WHEN dtype = 'fixed' THEN v ELSE 0 END, subtotal) AS DECIMAL(24, 9)) AS discount
FROM d
