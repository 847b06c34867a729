-- The two newest days of each series as a list, and the change between them.
WITH days AS (
  SELECT series_id, date_id,
         max(struct_pack(loaded := fetched_at, has := value IS NOT NULL, amount := value)) AS kept
  FROM fact_observation GROUP BY series_id, date_id
),
newest AS (
  SELECT series_id, list(struct_pack(day := date_id, amount := kept.amount, loaded := kept.loaded) ORDER BY date_id DESC)[1:2] AS two
  FROM days GROUP BY series_id
)
SELECT series_id, two[1].day AS latest_date,
       two[1].amount AS latest_value, two[2].day AS prev_date, two[2].amount AS prev_value,
       CAST(two[1].amount - two[2].amount AS DECIMAL(21,8)) AS change_abs,
       CAST(two[1].amount - two[2].amount AS DOUBLE) / nullif(CAST(two[2].amount AS DOUBLE), 0) + 0.0 AS change_pct
FROM newest
