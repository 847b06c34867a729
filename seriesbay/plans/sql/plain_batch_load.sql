-- Facts after loading the archive as one batch, or as they are if it names an unknown series.
WITH cleaned AS (
  SELECT nullif(trim(series_id, chr(9) || chr(10) || chr(13) || ' '), '') AS series_id, date_id, value, release_date
  FROM observation_archive),
complete AS (SELECT * FROM cleaned WHERE series_id IS NOT NULL AND date_id IS NOT NULL AND value IS NOT NULL),
loaded AS (
  SELECT DISTINCT ON (series_id, date_id) * FROM complete
  WHERE NOT EXISTS (SELECT 1 FROM complete c ANTI JOIN dim_series s ON s.series_id = c.series_id)
  ORDER BY series_id, date_id, release_date DESC NULLS LAST, value DESC)
SELECT f.series_id, f.date_id, f.value, f.release_date, f.fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM fact_observation f ANTI JOIN loaded l ON l.series_id = f.series_id AND l.date_id = f.date_id
UNION ALL
SELECT series_id, date_id, value, release_date, TIMESTAMP '2027-01-01 00:00:00' FROM loaded
