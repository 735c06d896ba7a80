-- The sale history as display text, in UTC, with the live store's display currency.
WITH sym AS (SELECT coalesce((SELECT CASE WHEN currency_symbol IS NULL OR currency_symbol = '' THEN '₱' ELSE currency_symbol END
                              FROM store_settings WHERE id = 1), '₱') AS s),
     h AS (SELECT DISTINCT p.* FROM pos_transactions p JOIN users u ON u.id = p.user_id)
SELECT h.id AS transaction_id, '#' || CAST(h.id AS VARCHAR) AS id_label,
       strftime(timezone('UTC', h.created_at), '%b %-d, %Y, %I:%M %p') AS date_label,
       upper(coalesce(h.payment_method, '')) AS method_label,
       CASE WHEN h.subtotal < 0 THEN '-' ELSE '' END || sym.s || format('{:,.2f}', abs(h.subtotal)) AS subtotal_label,
       CASE WHEN h.discount_amount > 0 THEN '-' || sym.s || format('{:,.2f}', h.discount_amount) ELSE '—' END AS discount_label,
       CASE WHEN h.tax_amount < 0 THEN '-' ELSE '' END || sym.s || format('{:,.2f}', abs(h.tax_amount)) AS tax_label,
       CASE WHEN h.total_amount < 0 THEN '-' ELSE '' END || sym.s || format('{:,.2f}', abs(h.total_amount)) AS total_label,
       CASE WHEN h.refund_status = 'refunded' THEN 'Refunded' ELSE 'Completed' END AS status_label
FROM h, sym
