-- Catalogued series with their newest repaired fact.
WITH repaired AS (
  SELECT series_id, date_id, value, release_date, fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date_id
      ORDER BY fetched_at DESC, value DESC NULLS LAST, release_date DESC NULLS LAST) AS k
    FROM fact_observation)
  WHERE k = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC) AS rn FROM repaired
)
SELECT s.series_id, s.series_name, s.source, s.unit, s.frequency,
       r.date_id AS latest_date, r.value AS latest_value, (r.fetched_at AT TIME ZONE 'UTC') AS fetched_at
FROM dim_series s JOIN ranked r ON r.series_id = s.series_id AND r.rn = 1
