-- Cart lines of every resumable hold at its stored prices.
WITH ok AS (SELECT id FROM ({parse_held_carts}) WHERE valid)
SELECT h.id AS hold_id, CAST(u.pos AS INTEGER) AS position,
       TRY_CAST(json_extract_string(u.x, '$.id') AS BIGINT) AS product_id,
       json_extract_string(u.x, '$.name') AS name,
       CAST(round(CAST(json_extract_string(u.x, '$.price') AS DECIMAL(38, 9)), 2) AS DECIMAL(10, 2)) AS price,
       CAST(round(CAST(json_extract_string(u.x, '$.quantity') AS DECIMAL(38, 9)), 3) AS DECIMAL(10, 3)) AS quantity,
       CASE WHEN json_extract_string(u.x, '$.tax_type') IS NULL OR json_extract_string(u.x, '$.tax_type') = ''
            THEN 'standard' ELSE json_extract_string(u.x, '$.tax_type') END AS tax_type
FROM held_transactions h JOIN ok ON ok.id = h.id,
     unnest(CAST(json_extract(h.cart_data, '$[*]') AS JSON[])) WITH ORDINALITY AS u(x, pos)
