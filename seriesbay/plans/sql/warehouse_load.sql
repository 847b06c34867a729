-- Facts after applying every accepted load in ascending load_id.
WITH {delivered_rows}, verdicts AS (
  SELECT c.load_id, count(*) AS rows_in,
         count(*) FILTER (WHERE c.series_id IS NOT NULL AND c.date_id IS NOT NULL AND c.value IS NOT NULL) AS rows_kept,
         CASE WHEN bool_or(c.oversized) THEN 'rejected_value'
              WHEN bool_or(c.series_id IS NOT NULL AND c.date_id IS NOT NULL AND c.value IS NOT NULL
                           AND c.series_id NOT IN (SELECT series_id FROM dim_series WHERE series_id IS NOT NULL))
              THEN 'rejected_series'
              ELSE 'accepted' END AS status
  FROM conformed c GROUP BY c.load_id),
winners AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.series_id, c.date_id ORDER BY c.load_id DESC, c.ingest_seq DESC) AS k
    FROM complete c JOIN verdicts v ON v.load_id = c.load_id AND v.status = 'accepted')
  WHERE k = 1)
SELECT series_id, date_id, value, release_date, (fetched_at AT TIME ZONE 'UTC') AS fetched_at FROM fact_observation f
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.series_id = f.series_id AND w.date_id = f.date_id)
UNION ALL
SELECT series_id, date_id, value, release_date, (received_at AT TIME ZONE 'UTC') FROM winners
