-- Every product row, active or not.
SELECT count(*)::BIGINT AS total_products_in_warehouse FROM products
