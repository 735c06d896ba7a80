-- Checkout bodies (earliest copy of each request) checked by JSON type, with the first failing reason.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/checkout') WHERE rn = 1),
j AS (
  SELECT request_id, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body) END AS top,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.items') END AS items_type,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.payment_method') END AS pm_type,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.discount_type') END AS dt_type,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.discount_value') END AS dv_type,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN json_type(body, '$.discount_amount') END AS da_type
  FROM r
),
checked AS (
  SELECT *,
    CASE WHEN items_type = 'ARRAY' THEN list_bool_and(list_transform(
      CAST(json_extract(body, '$.items[*]') AS JSON[]),
      lambda x: coalesce(
        json_type(x) = 'OBJECT'
        AND (json_type(x, '$.product_id') IN ('BIGINT', 'UBIGINT')
             OR (json_type(x, '$.product_id') IN ('DOUBLE', 'VARCHAR')
                 AND TRY_CAST(json_extract_string(x, '$.product_id') AS DECIMAL(38, 9))
                     = floor(TRY_CAST(json_extract_string(x, '$.product_id') AS DECIMAL(38, 9)))))
        AND (json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(x, '$.quantity') = 'VARCHAR' AND TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) IS NOT NULL))
        AND (json_type(x, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(x, '$.unit_price') = 'VARCHAR' AND TRY_CAST(json_extract_string(x, '$.unit_price') AS DOUBLE) IS NOT NULL))
        AND (json_type(x, '$.tax_type') IS NULL OR json_type(x, '$.tax_type') = 'VARCHAR'), false))) END AS items_ok
  FROM j
),
reasoned AS (
  SELECT *,
    CASE WHEN top IS DISTINCT FROM 'OBJECT' THEN 'malformed'
         WHEN items_type IS DISTINCT FROM 'ARRAY' THEN 'items'
         WHEN pm_type IS DISTINCT FROM 'VARCHAR' THEN 'payment_method'
         WHEN NOT coalesce(items_ok, true) THEN 'item_field'
         WHEN NOT ((dt_type IS NULL OR dt_type IN ('VARCHAR', 'NULL'))
                   AND (dv_type IS NULL OR dv_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
                   AND (da_type IS NULL OR da_type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) THEN 'discount'
    END AS reason
  FROM checked
)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN CAST(json_array_length(body, '$.items') AS INTEGER) END AS item_count,
       CASE WHEN reason IS NULL THEN json_extract_string(body, '$.payment_method') END AS payment_method,
       CASE WHEN reason IS NULL THEN CAST(round(coalesce(TRY_CAST(json_extract_string(body, '$.discount_amount') AS DECIMAL(38, 9)), 0), 9) AS DECIMAL(17, 9)) END AS discount_amount
FROM reasoned
