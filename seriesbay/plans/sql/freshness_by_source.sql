-- Per source: ok, stale and empty series as of 2026-12-31, and the newest load time.
WITH per AS (
  SELECT s.source, s.series_id, max(f.date_id) AS latest_date, max(f.fetched_at) AS last_fetched_at, count(f.series_id) AS n
  FROM (SELECT DISTINCT series_id, source FROM dim_series) s
  LEFT JOIN fact_observation f ON f.series_id = s.series_id
  GROUP BY s.source, s.series_id),
st AS (SELECT *, CASE WHEN coalesce(n, 0) = 0 THEN 'no_data'
            WHEN latest_date < DATE '2026-12-31' - INTERVAL 120 DAY THEN 'stale' ELSE 'ok' END AS status FROM per)
SELECT source, count(*) AS series_count,
       count(*) FILTER (WHERE status = 'ok') AS ok_count,
       count(*) FILTER (WHERE status = 'stale') AS stale_count,
       count(*) FILTER (WHERE status = 'no_data') AS no_data_count,
       (max(last_fetched_at) AT TIME ZONE 'UTC') AS last_fetched_at
FROM st GROUP BY source
