-- Runs of equal values among each key's accepted loads, in delivery order.
WITH {delivered_rows}, verdicts AS (
  SELECT c.load_id, count(*) AS rows_in,
         count(*) FILTER (WHERE c.series_id IS NOT NULL AND c.date_id IS NOT NULL AND c.value IS NOT NULL) AS rows_kept,
         CASE WHEN bool_or(c.oversized) THEN 'rejected_value'
              WHEN bool_or(c.series_id IS NOT NULL AND c.date_id IS NOT NULL AND c.value IS NOT NULL
                           AND c.series_id NOT IN (SELECT series_id FROM dim_series WHERE series_id IS NOT NULL))
              THEN 'rejected_series'
              ELSE 'accepted' END AS status
  FROM conformed c GROUP BY c.load_id),
given AS (
  SELECT c.series_id, c.date_id, c.load_id, max(c.ingest_seq) AS place,
         arg_max(c.value, c.ingest_seq) AS value, any_value(c.received_at) AS received_at
  FROM complete c JOIN verdicts v ON v.load_id = c.load_id AND v.status = 'accepted' GROUP BY ALL),
steps AS (SELECT *, lag(value) OVER (PARTITION BY series_id, date_id ORDER BY place) AS before FROM given),
versions AS (SELECT * FROM steps WHERE before IS NULL OR before <> value)
SELECT series_id, date_id, CAST(row_number() OVER w AS INTEGER) AS version, value, load_id,
       (received_at AT TIME ZONE 'UTC') AS received_at, lead(load_id) OVER w AS replaced_by,
       CAST(value - before AS DECIMAL(21,8)) AS revision
FROM versions WINDOW w AS (PARTITION BY series_id, date_id ORDER BY place)
