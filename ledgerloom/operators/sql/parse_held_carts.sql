-- Each stored cart: malformed, not_array, empty, bad_item, or resumable (null reason).
WITH h AS (
  SELECT id, cart_data,
         CASE WHEN json_valid(cart_data) THEN json_type(cart_data) END AS t
  FROM held_transactions
),
c AS (
  SELECT *,
    CASE WHEN t = 'ARRAY' THEN json_array_length(cart_data) END AS n,
    CASE WHEN t = 'ARRAY' THEN list_bool_and(list_transform(CAST(json_extract(cart_data, '$[*]') AS JSON[]),
      lambda x: coalesce(json_type(x) = 'OBJECT'
        AND (json_type(x, '$.id') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(x, '$.id') = 'VARCHAR' AND TRY_CAST(json_extract_string(x, '$.id') AS DOUBLE) IS NOT NULL))
        AND (json_type(x, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(x, '$.price') = 'VARCHAR' AND TRY_CAST(json_extract_string(x, '$.price') AS DOUBLE) IS NOT NULL))
        AND (json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             OR (json_type(x, '$.quantity') = 'VARCHAR' AND TRY_CAST(json_extract_string(x, '$.quantity') AS DOUBLE) IS NOT NULL)),
        false))) END AS items_ok
  FROM h
),
r AS (
  SELECT id, n,
    CASE WHEN t IS NULL THEN 'malformed' WHEN t <> 'ARRAY' THEN 'not_array' WHEN n = 0 THEN 'empty'
         WHEN NOT items_ok THEN 'bad_item' END AS reason
  FROM c
)
SELECT id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL OR reason = 'bad_item' THEN CAST(n AS INTEGER) END AS item_count
FROM r
