-- Batch keys to insert or update, and fact keys left untouched.
WITH {delivered_rows},
bk AS (SELECT DISTINCT series_id, date_id FROM complete),
fk AS (SELECT DISTINCT series_id, date_id FROM fact_observation)
SELECT 'inserted' AS key_class, (SELECT count(*) FROM bk WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.series_id = bk.series_id AND fk.date_id = bk.date_id)) AS key_count
UNION ALL
SELECT 'updated', (SELECT count(*) FROM bk WHERE EXISTS (SELECT 1 FROM fk WHERE fk.series_id = bk.series_id AND fk.date_id = bk.date_id))
UNION ALL
SELECT 'untouched', (SELECT count(*) FROM fk WHERE NOT EXISTS (SELECT 1 FROM bk WHERE fk.series_id = bk.series_id AND fk.date_id = bk.date_id))
