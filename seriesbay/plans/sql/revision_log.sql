-- Stored observations the batch would change.
WITH {delivered_rows},
lww AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date_id ORDER BY ingest_seq DESC) AS k FROM complete)
  WHERE k = 1), repaired AS (
  SELECT series_id, date_id, value, release_date, fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date_id
      ORDER BY fetched_at DESC, value DESC NULLS LAST, release_date DESC NULLS LAST) AS k
    FROM fact_observation)
  WHERE k = 1)
SELECT l.series_id, l.date_id, r.value AS old_value, l.value AS new_value,
       CAST(l.value - r.value AS DECIMAL(21,8)) AS revision, l.load_id
FROM lww l JOIN repaired r ON r.series_id = l.series_id AND r.date_id = l.date_id
WHERE r.value IS NULL OR r.value <> l.value
