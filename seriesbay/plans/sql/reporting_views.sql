-- Row counts of the three reporting views.
SELECT 'vw_latest_value_per_series' AS view_name,
       (SELECT count(DISTINCT s.series_id) FROM dim_series s
        WHERE EXISTS (SELECT 1 FROM fact_observation f WHERE f.series_id = s.series_id)) AS row_count
UNION ALL
SELECT 'vw_change_vs_prev_period', (SELECT count(DISTINCT series_id) FROM fact_observation)
UNION ALL
SELECT 'vw_data_freshness', (SELECT count(DISTINCT series_id) FROM fact_observation)
