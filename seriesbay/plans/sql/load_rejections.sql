-- Per rejected load: its status, oversized value count and sorted unknown kept series codes.
WITH {delivered_rows},
verdicts AS (
  SELECT c.load_id,
         CASE WHEN bool_or(c.oversized) THEN 'rejected_value'
              WHEN bool_or(c.series_id IS NOT NULL AND c.date_id IS NOT NULL AND c.value IS NOT NULL
                           AND c.series_id NOT IN (SELECT series_id FROM dim_series WHERE series_id IS NOT NULL))
              THEN 'rejected_series'
              ELSE 'accepted' END AS status,
         count(*) FILTER (WHERE c.oversized) AS oversized_values
  FROM conformed c GROUP BY c.load_id),
unknown AS (
  SELECT load_id, list_sort(list(DISTINCT series_id)) AS unknown_series
  FROM complete
  WHERE series_id NOT IN (SELECT series_id FROM dim_series WHERE series_id IS NOT NULL)
  GROUP BY load_id)
SELECT v.load_id, v.status, v.oversized_values, coalesce(u.unknown_series, CAST([] AS VARCHAR[])) AS unknown_series
FROM verdicts v LEFT JOIN unknown u ON u.load_id = v.load_id
WHERE v.status <> 'accepted'
