-- Month by month from each series' first to its last observation, with the newest value known by then.
WITH days AS (
  SELECT series_id, date_id, max(struct_pack(loaded := fetched_at, has := value IS NOT NULL, amount := value)).amount AS value
  FROM fact_observation WHERE series_id IN (SELECT series_id FROM dim_series) GROUP BY ALL),
observed AS (SELECT * FROM days WHERE value IS NOT NULL),
spans AS (SELECT series_id, date_trunc('month', min(date_id)) AS first_month, max(date_id) AS last_day FROM observed GROUP BY ALL),
months AS (SELECT series_id, CAST(unnest(generate_series(first_month, last_day, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans),
panel AS (
  SELECT m.series_id, m.month, o.value, o.date_id AS value_date,
         (SELECT count(*) FROM observed n WHERE n.series_id = m.series_id AND date_trunc('month', n.date_id) = m.month) AS observations
  FROM (SELECT *, CAST(month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end FROM months) m
  ASOF JOIN observed o ON o.series_id = m.series_id AND o.date_id <= m.month_end)
SELECT p.*, CAST(p.value - b.value AS DOUBLE) / nullif(CAST(b.value AS DOUBLE), 0) + 0.0 AS year_change_pct
FROM panel p LEFT JOIN panel b ON b.series_id = p.series_id AND b.month = p.month - INTERVAL 1 YEAR
