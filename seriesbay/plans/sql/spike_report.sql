-- Turning points whose nearer neighbour is more than ten median changes away.
WITH days AS (
  SELECT series_id, date_id, max(struct_pack(loaded := fetched_at, has := value IS NOT NULL, amount := value)).amount AS value
  FROM fact_observation GROUP BY ALL),
steps AS (
  SELECT *, lag(value) OVER w AS prev_value, lead(value) OVER w AS next_value
  FROM days WHERE value IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY date_id)),
sorted AS (
  SELECT series_id, list_sort(list(abs(value - prev_value))) AS changes FROM steps WHERE prev_value IS NOT NULL GROUP BY ALL),
usual AS (SELECT series_id, changes[(len(changes) + 1) // 2] + changes[len(changes) // 2 + 1] AS twice FROM sorted),
turns AS (
  SELECT s.*, u.twice, least(abs(value - prev_value), abs(value - next_value)) AS distance
  FROM steps s JOIN usual u ON u.series_id IS NOT DISTINCT FROM s.series_id
  WHERE sign(value - prev_value) * sign(value - next_value) = 1)
SELECT series_id, date_id, value, prev_value, next_value, CAST(twice AS DOUBLE) / 2 AS typical_change,
       CASE WHEN twice > 0 THEN CAST(distance AS DOUBLE) / (CAST(twice AS DOUBLE) / 2) END AS ratio
FROM turns WHERE distance > 5 * twice
