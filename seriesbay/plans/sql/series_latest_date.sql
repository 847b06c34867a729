-- Newest observation date per catalogued series.
SELECT s.series_id, max(f.date_id) AS latest_date
FROM (SELECT DISTINCT series_id FROM dim_series) s
LEFT JOIN fact_observation f ON f.series_id = s.series_id
GROUP BY s.series_id
