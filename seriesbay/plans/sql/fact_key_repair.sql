-- One fact row per key: latest load time, then larger value.
WITH repaired AS (
  SELECT series_id, date_id, value, release_date, fetched_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date_id
      ORDER BY fetched_at DESC, value DESC NULLS LAST, release_date DESC NULLS LAST) AS k
    FROM fact_observation)
  WHERE k = 1)
SELECT series_id, date_id, value, release_date, (fetched_at AT TIME ZONE 'UTC') AS fetched_at FROM repaired
