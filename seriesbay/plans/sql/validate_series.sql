-- Validation status per catalogued series as of 2026-12-31 with a 120-day limit.
WITH per AS (
  SELECT s.series_id, count(DISTINCT f.date_id) AS row_count, max(f.date_id) AS latest_date
  FROM (SELECT DISTINCT series_id FROM dim_series) s
  LEFT JOIN fact_observation f ON f.series_id = s.series_id
  GROUP BY s.series_id)
SELECT series_id, CAST(row_count AS BIGINT) AS row_count, latest_date,
       CASE WHEN coalesce(row_count, 0) = 0 THEN 'no_data'
            WHEN latest_date < DATE '2026-12-31' - INTERVAL 120 DAY THEN 'stale' ELSE 'ok' END AS status
FROM per
