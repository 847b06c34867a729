-- Successive dates with missing periods between them; a period is named by the day it starts on.
WITH dates AS (
  SELECT series_id, date_id FROM fact_observation WHERE date_id IS NOT NULL
  UNION
  SELECT trim(series_id, chr(9) || chr(10) || chr(13) || ' '), date_id FROM observation_archive WHERE date_id IS NOT NULL),
pairs AS (
  SELECT d.series_id, d.date_id AS gap_after, lead(d.date_id) OVER (PARTITION BY d.series_id ORDER BY d.date_id) AS gap_before,
         s.frequency, lower(trim(s.frequency)) AS kind
  FROM dates d JOIN dim_series s ON s.series_id = d.series_id),
counted AS (
  SELECT series_id, gap_after, gap_before, frequency,
         CASE kind
           WHEN 'daily' THEN len(list_filter(generate_series(gap_after + 1, gap_before - 1, INTERVAL 1 DAY), lambda d: isodow(d) < 6))
           WHEN 'monthly' THEN date_diff('month', gap_after, gap_before) - 1
           WHEN 'quarterly' THEN date_diff('quarter', gap_after, gap_before) - 1
           WHEN 'annual' THEN date_diff('year', gap_after, gap_before) - 1 END AS missing_periods
  FROM pairs WHERE gap_before IS NOT NULL)
SELECT * FROM counted WHERE missing_periods > 0
