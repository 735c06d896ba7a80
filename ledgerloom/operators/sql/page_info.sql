-- Paging summary of the history under the 'all' tab, page 1 of 10 rows.
WITH h AS (SELECT DISTINCT s.id FROM pos_transactions s JOIN users u ON u.id = s.user_id)
SELECT count(*)::BIGINT AS total, CAST(ceil(count(*) / 10.0) AS BIGINT) AS total_pages,
       CASE WHEN count(*) = 0 THEN 0 ELSE 1 END::BIGINT AS first_row, least(10, count(*))::BIGINT AS last_row
FROM h
