-- Booked amounts of each valid checkout whose items fit their columns: per-class tax prorated by the
-- discount, computed on scaled whole numbers and each amount rounded once, half away from zero.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/checkout') WHERE rn = 1),
valid AS (
  SELECT v.request_id, r.body FROM ({parse_checkout_documents}) v JOIN r USING (request_id) WHERE v.valid
),
rates AS (SELECT name, arg_max(rate, id) AS rate FROM tax_rates GROUP BY name),
items AS (
  SELECT request_id, x,
         CAST(round(CAST(json_extract_string(x, '$.quantity') AS DECIMAL(38, 9)), 3) AS DECIMAL(38, 3)) AS q,
         CAST(round(CAST(json_extract_string(x, '$.unit_price') AS DECIMAL(38, 9)), 2) AS DECIMAL(38, 2)) AS p,
         coalesce(json_extract_string(x, '$.tax_type'), 'standard') AS tax_type
  FROM valid, unnest(CAST(json_extract(body, '$.items[*]') AS JSON[])) AS u(x)
),
priced AS (
  SELECT i.*, round(q * p, 2) AS lt,
         coalesce(rt.rate, (SELECT rate FROM rates WHERE name = 'standard'), 0.12) AS rate
  FROM items i LEFT JOIN rates rt ON rt.name = i.tax_type
),
baskets AS (
  SELECT v.request_id,
         coalesce(sum(p.q * p.p), 0) AS s_exact,
         coalesce(sum(p.q * p.p * p.rate), 0) AS g_exact,
         bool_and(abs(p.q) < 10000000 AND abs(p.p) < 100000000 AND abs(p.lt) < 100000000) AS fits
  FROM valid v LEFT JOIN priced p USING (request_id) GROUP BY v.request_id
),
scaled AS (
  SELECT b.request_id, b.s_exact, d.discount_amount AS d_exact,
         CAST(b.s_exact * 100000 AS HUGEINT) AS s,
         CAST(b.g_exact * 1000000000 AS HUGEINT) AS g,
         CAST((b.s_exact - d.discount_amount) * 1000000000 AS HUGEINT) AS t
  FROM baskets b JOIN ({parse_checkout_documents}) d USING (request_id)
  WHERE coalesce(b.fits, true)
)
SELECT request_id,
       CAST(round(s_exact, 2) AS DECIMAL(10, 2)) AS subtotal,
       CAST(round(d_exact, 2) AS DECIMAL(10, 2)) AS discount_amount,
       CAST(CASE WHEN s <= 0 THEN 0
                 ELSE sign(t * g) * ((2 * abs(t * g) + s * 100000000000) // (2 * s * 100000000000)) END / 100 AS DECIMAL(10, 2)) AS tax_amount,
       CAST(CASE WHEN s <= 0 THEN sign(t) * ((2 * abs(t) + 10000000) // 20000000)
                 ELSE sign(t * (s * 10000 + g)) * ((2 * abs(t * (s * 10000 + g)) + s * 100000000000) // (2 * s * 100000000000)) END / 100
            AS DECIMAL(10, 2)) AS total_amount
FROM scaled
