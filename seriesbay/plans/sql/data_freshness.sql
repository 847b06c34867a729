-- Newest load time and newest observation date per fact series.
SELECT series_id, (max(fetched_at) AT TIME ZONE 'UTC') AS last_fetched_at, max(date_id) AS latest_observation_date
FROM fact_observation GROUP BY series_id
