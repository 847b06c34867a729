-- Latest date and value of the headline series, if catalogued and observed.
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
SELECT r.series_id, r.date_id AS latest_date, r.value AS latest_value
FROM ranked r
WHERE r.rn = 1 AND r.series_id = 'HQRDPOL'
  AND EXISTS (SELECT 1 FROM dim_series s WHERE s.series_id = r.series_id)
