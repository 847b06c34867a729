-- Newest repaired fact dated on or before 2020-12-31, per series.
WITH repaired AS (
  SELECT series_id, date_id, value, release_date, fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date_id
      ORDER BY fetched_at DESC, value DESC NULLS LAST, release_date DESC NULLS LAST) AS k
    FROM fact_observation)
  WHERE k = 1
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date_id DESC) AS rn
  FROM repaired WHERE date_id <= DATE '2020-12-31')
SELECT series_id, date_id AS as_of_date, value, (fetched_at AT TIME ZONE 'UTC') AS fetched_at FROM r WHERE rn = 1
