-- Per series: delivered keys, keys with differing delivered values, and the largest spread.
WITH {delivered_rows},
per_key AS (
  SELECT series_id, date_id, count(DISTINCT value) AS n, max(value) - min(value) AS spread
  FROM complete GROUP BY series_id, date_id)
SELECT series_id, count(*) AS keys_delivered, count(*) FILTER (WHERE n >= 2) AS keys_revised,
       CAST(max(spread) AS DECIMAL(21,8)) AS max_spread
FROM per_key GROUP BY series_id
