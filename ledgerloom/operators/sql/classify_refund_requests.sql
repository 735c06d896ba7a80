-- Refund requests (earliest copy each): not_found, already_refunded, or accepted for the first one per refundable sale.
WITH r AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at, user_id NULLS FIRST, route, transaction_id NULLS FIRST, hold_id NULLS FIRST, body NULLS FIRST) AS rn FROM api_requests WHERE route = 'POST /api/refund') WHERE rn = 1),
     s AS (SELECT DISTINCT id, refund_status FROM pos_transactions),
     j AS (SELECT r.*, s.id AS sale_id, s.refund_status FROM r LEFT JOIN s ON s.id = r.transaction_id),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, request_id) AS k
                FROM j WHERE sale_id IS NOT NULL AND refund_status IS DISTINCT FROM 'refunded')
SELECT j.request_id, j.transaction_id,
       CASE WHEN j.sale_id IS NULL THEN 'not_found'
            WHEN j.refund_status = 'refunded' THEN 'already_refunded'
            WHEN ranked.k = 1 THEN 'accepted' ELSE 'already_refunded' END AS outcome
FROM j LEFT JOIN ranked USING (request_id)
