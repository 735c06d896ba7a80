-- Pairs of products in at least a thousandth of all baskets.
WITH b AS (SELECT DISTINCT l.transaction_id AS sale, l.product_id AS item FROM transaction_lines l
           WHERE l.product_id IN (SELECT id FROM products)
             AND l.transaction_id IN (SELECT id FROM pos_transactions WHERE refund_status = 'completed')),
     n AS (SELECT count(DISTINCT sale) AS baskets FROM b),
     c AS (SELECT item, count(*) AS n FROM b GROUP BY item),
     t AS (SELECT x.item AS a, y.item AS b, count(*) AS together
           FROM b x JOIN b y ON x.sale = y.sale AND x.item < y.item GROUP BY x.item, y.item)
SELECT t.a AS product_a, t.b AS product_b, t.together, t.together / n.baskets AS share,
       t.together::DOUBLE * n.baskets / (ca.n::DOUBLE * cb.n) AS lift
FROM t, n, c ca, c cb WHERE ca.item = t.a AND cb.item = t.b AND t.together >= 0.001 * n.baskets
