-- Repaired facts of each request's distinct codes within its requested date range.
WITH repaired AS (
  SELECT series_id, date_id, value
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY series_id, date_id
      ORDER BY fetched_at DESC, value DESC NULLS LAST, release_date DESC NULLS LAST) AS k
    FROM fact_observation)
  WHERE k = 1),
req AS (
  SELECT request_id, unnest(list_distinct(series_codes)) AS series_id,
         CAST(try_strptime(date_from, '%d/%b/%Y') AS DATE) AS d_from,
         CASE WHEN lower(trim(date_to)) = 'now' THEN CAST(requested_at AT TIME ZONE 'UTC' AS DATE)
              ELSE CAST(try_strptime(date_to, '%d/%b/%Y') AS DATE) END AS d_to
  FROM feed_requests)
SELECT r.request_id, f.series_id, f.date_id, f.value
FROM req r JOIN repaired f ON f.series_id = r.series_id
WHERE f.date_id BETWEEN r.d_from AND r.d_to
