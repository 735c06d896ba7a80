-- Exact subtotal and gross tax of each valid checkout whose items fit, including empty baskets.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/checkout') WHERE rn = 1),
valid AS (SELECT v.request_id FROM ({parse_checkout_documents}) v WHERE v.valid AND v.item_count = 0),
rates AS (SELECT name, arg_max(rate, id) AS rate FROM tax_rates GROUP BY name),
lines AS (SELECT l.*, coalesce(rt.rate, (SELECT rate FROM rates WHERE name = 'standard'), 0.12) AS rate
          FROM ({price_lines}) l LEFT JOIN rates rt ON rt.name = l.tax_type)
SELECT request_id, CAST(sum(quantity * unit_price) AS DECIMAL(20, 5)) AS subtotal,
       CAST(sum(quantity * unit_price * rate) AS DECIMAL(24, 9)) AS gross_tax
FROM lines GROUP BY request_id
UNION ALL
SELECT request_id, CAST(0 AS DECIMAL(20, 5)), CAST(0 AS DECIMAL(24, 9)) FROM valid
