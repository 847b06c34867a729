-- Last delivered complete row per observation key.
WITH {delivered_rows},
lww AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date_id ORDER BY ingest_seq DESC) AS k FROM complete)
  WHERE k = 1)
SELECT series_id, date_id, value, release_date, ingest_seq, load_id FROM lww
