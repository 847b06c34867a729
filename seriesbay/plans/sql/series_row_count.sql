-- Distinct observation dates per catalogued series.
SELECT s.series_id, CAST(count(DISTINCT f.date_id) AS BIGINT) AS row_count
FROM (SELECT DISTINCT series_id FROM dim_series) s
LEFT JOIN fact_observation f ON f.series_id = s.series_id
GROUP BY s.series_id
