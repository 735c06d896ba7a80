-- Each request (earliest copy) against the role rules, with non-manager discounts flagged.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests) WHERE rn = 1),
     j AS (SELECT r.*, u.id AS uid, u.role FROM r LEFT JOIN users u ON u.id = r.user_id),
     c AS (SELECT *,
             CASE WHEN route = 'GET /api/products' THEN 'ok'
                  WHEN user_id IS NULL THEN 'no_user'
                  WHEN uid IS NULL THEN 'unknown_user'
                  WHEN (route IN ('POST /api/refund', 'GET /api/transactions') OR route LIKE '%/api/reports/%')
                       AND role IS DISTINCT FROM 'manager' THEN 'not_manager'
                  ELSE 'ok' END AS reason
           FROM j)
SELECT request_id, route, reason = 'ok' AS allowed, reason,
       coalesce(reason = 'ok' AND route = 'POST /api/checkout' AND role IS DISTINCT FROM 'manager'
                AND CASE WHEN body IS NOT NULL AND json_valid(body)
                         THEN TRY_CAST(json_extract_string(body, '$.discount_amount') AS DOUBLE) > 0 END, false) AS flagged
FROM c
