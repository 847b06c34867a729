-- Five largest relative moves of the newest value per source.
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
moves AS (
  SELECT s.source, cur.series_id,
         CASE WHEN prev.value = 0 THEN NULL ELSE CAST(cur.value - prev.value AS DOUBLE) / CAST(prev.value AS DOUBLE) + 0.0 END AS change_pct
  FROM (SELECT DISTINCT series_id, source FROM dim_series) s
  JOIN ranked cur ON cur.series_id = s.series_id AND cur.rn = 1
  LEFT JOIN ranked prev ON prev.series_id = cur.series_id AND prev.rn = 2),
ordered AS (
  SELECT source, series_id, change_pct,
         row_number() OVER (PARTITION BY source ORDER BY abs(change_pct) DESC, series_id ASC) AS mover_rank
  FROM moves WHERE change_pct IS NOT NULL)
SELECT source, CAST(mover_rank AS INTEGER) AS mover_rank, series_id, change_pct FROM ordered WHERE mover_rank <= 5
