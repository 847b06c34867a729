-- Every repaired fact numbered from its series' newest (1) to oldest.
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
SELECT series_id, date_id, value, CAST(rn AS INTEGER) AS rn FROM ranked
