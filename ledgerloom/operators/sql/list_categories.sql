-- Every category's id and name.
SELECT id, name FROM categories
