-- Active products: daily units sold over the 28 days before the latest sale, stock and days of cover,
-- with both ratios computed on whole numbers and rounded half away from zero.
WITH w AS (SELECT DISTINCT id FROM pos_transactions
           WHERE refund_status = 'completed'
             AND created_at >= (SELECT max(created_at) FROM pos_transactions) - INTERVAL 28 DAY),
     l AS (SELECT DISTINCT id, transaction_id, product_id, quantity FROM transaction_lines),
     sold AS (SELECT l.product_id, CAST(sum(l.quantity) * 1000 AS HUGEINT) AS q_milli
              FROM l JOIN w ON w.id = l.transaction_id GROUP BY 1),
     rated AS (SELECT product_id, q_milli,
                      sign(q_milli) * ((2 * abs(q_milli) * 1000 + 28) // 56) AS rate_micro
               FROM sold)
SELECT p.id AS product_id, p.name, p.stock_quantity,
       CAST(r.rate_micro / 1000000 AS DECIMAL(20, 6)) AS daily_units,
       CASE WHEN p.stock_quantity <= 0 THEN 0
            WHEN r.q_milli > 0 THEN CAST(
                sign(CAST(p.stock_quantity * 1000 AS HUGEINT))
                * ((2 * abs(CAST(p.stock_quantity * 1000 AS HUGEINT)) * 100000 + r.rate_micro) // (2 * r.rate_micro))
                / 100 AS DECIMAL(20, 2)) END AS days_of_cover
FROM products p LEFT JOIN rated r ON r.product_id = p.id WHERE p.is_active
