-- Every hold, newest first (null times first), ties by id descending.
SELECT id, label, cart_data, created_at FROM held_transactions ORDER BY created_at DESC NULLS FIRST, id DESC
