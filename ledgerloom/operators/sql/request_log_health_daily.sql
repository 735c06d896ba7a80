-- Per UTC day and route of each request's earliest copy: requests, retries, late and anonymous.
WITH c AS (SELECT request_id, count(*) AS copies,
                  arg_min(struct_pack(received_at := received_at, sent_at := sent_at, route := route, user_id := user_id),
                          struct_pack(received_at := received_at, sent_at := sent_at, route := route, user_id := user_id)) AS r
           FROM api_requests GROUP BY request_id)
SELECT CAST(timezone('UTC', r.received_at) AS DATE) AS received_date, r.route AS route,
       count(*)::BIGINT AS requests, (sum(copies) - count(*))::BIGINT AS retries,
       count(*) FILTER (WHERE r.received_at - r.sent_at > INTERVAL 10 MINUTE)::BIGINT AS late,
       count(*) FILTER (WHERE r.user_id IS NULL)::BIGINT AS anonymous
FROM c GROUP BY 1, 2
