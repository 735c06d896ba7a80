-- Completed sales with a positive discount, per stored discount type.
WITH s AS (SELECT DISTINCT id, discount_type, discount_amount, subtotal FROM pos_transactions
           WHERE refund_status = 'completed' AND discount_amount > 0)
SELECT discount_type, count(*)::BIGINT AS sale_count, CAST(sum(discount_amount) AS DECIMAL(20,2)) AS discount_total,
       count(*) FILTER (WHERE discount_amount > subtotal)::BIGINT AS over_subtotal
FROM s GROUP BY 1
