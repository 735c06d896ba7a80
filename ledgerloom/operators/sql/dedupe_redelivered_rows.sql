-- Stored rows, rows after removing copies, and copies removed, per table.
SELECT 'pos_transactions' AS table_name, (SELECT count(*) FROM pos_transactions)::BIGINT AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_transactions))::BIGINT AS rows_out,
       ((SELECT count(*) FROM pos_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_transactions)))::BIGINT AS copies_removed
UNION ALL
SELECT 'transaction_lines', (SELECT count(*) FROM transaction_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_lines)),
       (SELECT count(*) FROM transaction_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_lines))
UNION ALL
SELECT 'cart_events', (SELECT count(*) FROM cart_events), (SELECT count(*) FROM (SELECT DISTINCT * FROM cart_events)),
       (SELECT count(*) FROM cart_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cart_events))
UNION ALL
SELECT 'api_requests', (SELECT count(*) FROM api_requests), (SELECT count(DISTINCT request_id) FROM api_requests),
       (SELECT count(*) FROM api_requests) - (SELECT count(DISTINCT request_id) FROM api_requests)
