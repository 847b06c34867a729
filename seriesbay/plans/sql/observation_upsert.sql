-- Facts after upserting the whole batch at 2027-01-01 00:00 UTC.
WITH {delivered_rows},
lww AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, date_id ORDER BY ingest_seq DESC) AS k FROM complete)
  WHERE k = 1)
SELECT series_id, date_id, value, release_date, (fetched_at AT TIME ZONE 'UTC') AS fetched_at FROM fact_observation f
WHERE NOT EXISTS (SELECT 1 FROM lww WHERE lww.series_id = f.series_id AND lww.date_id = f.date_id)
UNION ALL
SELECT series_id, date_id, value, release_date, TIMESTAMP '2027-01-01 00:00:00' FROM lww
