-- For every month end, all rows received by then are ranked anew.
WITH {delivered_rows}, verdicts AS (
  SELECT c.load_id, count(*) AS rows_in,
         count(*) FILTER (WHERE c.series_id IS NOT NULL AND c.date_id IS NOT NULL AND c.value IS NOT NULL) AS rows_kept,
         CASE WHEN bool_or(c.oversized) THEN 'rejected_value'
              WHEN bool_or(c.series_id IS NOT NULL AND c.date_id IS NOT NULL AND c.value IS NOT NULL
                           AND c.series_id NOT IN (SELECT series_id FROM dim_series WHERE series_id IS NOT NULL))
              THEN 'rejected_series'
              ELSE 'accepted' END AS status
  FROM conformed c GROUP BY c.load_id),
known_rows AS (
  SELECT c.series_id, c.date_id, c.ingest_seq, c.value, CAST(c.received_at AT TIME ZONE 'UTC' AS DATE) AS received
  FROM complete c JOIN verdicts v ON v.load_id = c.load_id AND v.status = 'accepted'),
ends AS (SELECT CAST(unnest(generate_series(DATE '2025-02-01', DATE '2027-01-01', INTERVAL 1 MONTH)) AS DATE) - 1 AS snapshot),
standing AS (
  SELECT e.snapshot, k.series_id, k.date_id, arg_max(k.value, k.ingest_seq) AS value
  FROM ends e JOIN known_rows k ON k.received <= e.snapshot GROUP BY ALL),
finals AS (SELECT series_id, date_id, arg_max(value, ingest_seq) AS final_value FROM known_rows GROUP BY ALL),
newest AS (
  SELECT snapshot, series_id, count(*) AS known_keys, max(date_id) AS latest_date, arg_max(value, date_id) AS latest_value
  FROM standing GROUP BY ALL)
SELECT n.snapshot, n.series_id, n.known_keys, n.latest_date, n.latest_value, f.final_value,
       CAST(f.final_value - n.latest_value AS DECIMAL(21,8)) AS revision
FROM newest n JOIN finals f ON f.series_id = n.series_id AND f.date_id = n.latest_date
