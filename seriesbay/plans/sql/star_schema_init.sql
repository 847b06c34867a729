-- Row counts of the three warehouse tables, which all exist.
SELECT 'dim_series' AS table_name, count(*) AS row_count FROM dim_series
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_observation', count(*) FROM fact_observation
