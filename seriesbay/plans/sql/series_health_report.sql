-- Health row per catalogued series as of 2026-12-31 with a 120-day limit.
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
),
stats AS (SELECT series_id, count(*) AS row_count, max(fetched_at) AS last_fetched_at FROM repaired GROUP BY series_id)
SELECT s.series_id, CAST(coalesce(st.row_count, 0) AS BIGINT) AS row_count,
       cur.date_id AS latest_date, cur.value AS latest_value, prev.value AS prev_value,
       CAST(cur.value - prev.value AS DECIMAL(21,8)) AS change_abs,
       (st.last_fetched_at AT TIME ZONE 'UTC') AS last_fetched_at,
       CASE WHEN coalesce(st.row_count, 0) = 0 THEN 'no_data'
            WHEN cur.date_id < DATE '2026-12-31' - INTERVAL 120 DAY THEN 'stale' ELSE 'ok' END AS status
FROM (SELECT DISTINCT series_id FROM dim_series) s
LEFT JOIN stats st ON st.series_id = s.series_id
LEFT JOIN ranked cur ON cur.series_id = s.series_id AND cur.rn = 1
LEFT JOIN ranked prev ON prev.series_id = s.series_id AND prev.rn = 2
