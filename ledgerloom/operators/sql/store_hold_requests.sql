-- Hold requests (earliest copy): held when a known user sends a JSON object with a non-empty cart.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/hold') WHERE rn = 1),
j AS (
  SELECT r.*,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS top,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.cart') END AS cart_type,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.label') END AS label_type
  FROM r
),
k AS (
  SELECT *,
    coalesce(user_id IN (SELECT id FROM users), false)
    AND top = 'OBJECT' AND cart_type IS NOT NULL AND cart_type <> 'NULL'
    AND NOT (CASE WHEN cart_type = 'ARRAY' THEN json_array_length(body, '$.cart') = 0
                  WHEN cart_type = 'OBJECT' THEN len(json_keys(body, '$.cart')) = 0
                  WHEN cart_type = 'VARCHAR' THEN json_extract_string(body, '$.cart') = ''
                  ELSE false END) AS ok
  FROM j
),
numbered AS (
  SELECT request_id, row_number() OVER (ORDER BY received_at, request_id) AS pos FROM k WHERE ok
)
SELECT k.request_id,
       CASE WHEN ok THEN 'held' ELSE 'rejected' END AS outcome,
       (SELECT coalesce(max(id), 0) FROM held_transactions) + numbered.pos AS hold_id,
       CASE WHEN NOT ok THEN NULL
            WHEN label_type IS NULL THEN 'Held Sale'
            WHEN label_type = 'NULL' THEN NULL
            WHEN label_type = 'VARCHAR' THEN json_extract_string(body, '$.label')
            ELSE CAST(json_extract(body, '$.label') AS VARCHAR) END AS label,
       CASE WHEN NOT ok THEN NULL
            WHEN cart_type = 'ARRAY' THEN CAST(json_array_length(body, '$.cart') AS INTEGER)
            WHEN cart_type = 'OBJECT' THEN 1 END AS item_count
FROM k LEFT JOIN numbered USING (request_id)
