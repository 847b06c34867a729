-- Duplicate keys, null keys and missing required attributes.
SELECT 'dim_series' AS table_name, 'duplicate_key' AS check_name, series_id AS key_text, count(*) AS row_count
FROM dim_series WHERE series_id IS NOT NULL GROUP BY series_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_date', 'duplicate_key', strftime(date_id, '%Y-%m-%d'), count(*)
FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_observation', 'duplicate_key', series_id || '|' || strftime(date_id, '%Y-%m-%d'), count(*)
FROM fact_observation WHERE series_id IS NOT NULL AND date_id IS NOT NULL
GROUP BY series_id, date_id HAVING count(*) > 1
UNION ALL
SELECT * FROM (
  SELECT 'dim_series', 'null_key', NULL, count(*) FILTER (WHERE series_id IS NULL) FROM dim_series
  UNION ALL SELECT 'dim_series', 'null_series_name', NULL, count(*) FILTER (WHERE series_name IS NULL) FROM dim_series
  UNION ALL SELECT 'dim_series', 'null_source', NULL, count(*) FILTER (WHERE source IS NULL) FROM dim_series
  UNION ALL SELECT 'dim_date', 'null_key', NULL, count(*) FILTER (WHERE date_id IS NULL) FROM dim_date
  UNION ALL SELECT 'fact_observation', 'null_key', NULL,
                   count(*) FILTER (WHERE series_id IS NULL OR date_id IS NULL) FROM fact_observation
) AS c(table_name, check_name, key_text, row_count)
WHERE row_count > 0
