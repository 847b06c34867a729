-- Fact keys whose series or date is missing from its dimension.
SELECT f.series_id, f.date_id,
       NOT EXISTS (SELECT 1 FROM dim_series s WHERE s.series_id = f.series_id) AS missing_series,
       NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id) AS missing_date,
       count(*) AS row_count
FROM fact_observation f
GROUP BY f.series_id, f.date_id
HAVING NOT EXISTS (SELECT 1 FROM dim_series s WHERE s.series_id = f.series_id)
    OR NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = f.date_id)
