-- Hold deletions: the first request by the hold's owner deletes it; every other request deletes nothing.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'DELETE /api/hold') WHERE rn = 1),
     j AS (SELECT r.*, h.cashier_id FROM r LEFT JOIN held_transactions h ON h.id = r.hold_id),
     ranked AS (SELECT request_id, row_number() OVER (PARTITION BY hold_id ORDER BY received_at, request_id) AS k
                FROM j WHERE cashier_id IS NOT NULL AND cashier_id = user_id)
SELECT j.request_id, j.hold_id, coalesce(ranked.k = 1, false) AS deleted
FROM j LEFT JOIN ranked USING (request_id)
