-- Newest date per fact series and whether it is over 120 days before 2026-12-31.
SELECT series_id, max(date_id) AS latest_date,
       max(date_id) < DATE '2026-12-31' - INTERVAL 120 DAY AS is_stale
FROM fact_observation GROUP BY series_id
