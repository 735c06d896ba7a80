-- Each sale's line count and line sum against its stored subtotal and parts.
WITH s AS (SELECT DISTINCT id, subtotal, discount_amount, tax_amount, total_amount FROM pos_transactions),
     l AS (SELECT transaction_id, count(*) AS n, sum(line_total) AS t
           FROM (SELECT DISTINCT id, transaction_id, line_total FROM transaction_lines) GROUP BY 1)
SELECT s.id AS transaction_id, coalesce(l.n, 0)::BIGINT AS line_count,
       CAST(coalesce(l.t, 0) AS DECIMAL(20,2)) AS lines_total,
       CAST(s.subtotal - coalesce(l.t, 0) AS DECIMAL(21,2)) AS subtotal_gap,
       CAST(s.total_amount - (s.subtotal - coalesce(s.discount_amount, 0) + s.tax_amount) AS DECIMAL(22,2)) AS total_gap
FROM s LEFT JOIN l ON l.transaction_id = s.id
