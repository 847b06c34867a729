-- Per series and year; averages are rounded in whole units of the eighth decimal place.
WITH days AS (
  SELECT series_id, date_id, max(struct_pack(loaded := fetched_at, has := value IS NOT NULL, amount := value)).amount AS value
  FROM fact_observation GROUP BY ALL),
years AS (
  SELECT series_id, CAST(year(date_id) AS INTEGER) AS year, count(*) AS observations,
         sum(CAST(value * CAST(100000000 AS DECIMAL(9,0)) AS HUGEINT)) AS units,
         min(value) AS lowest, max(value) AS highest, arg_max(value, date_id) AS closing
  FROM days WHERE value IS NOT NULL GROUP BY ALL),
averaged AS (
  SELECT *, CAST(CAST(CAST(sign(units) AS HUGEINT) * ((2 * abs(units) + observations) // (2 * observations)) AS DECIMAL(20,0))
                 * CAST(0.00000001 AS DECIMAL(9,8)) AS DECIMAL(20,8)) AS average
  FROM years)
SELECT y.series_id, y.year, s.series_name, s.source, s.unit, y.observations, y.average, y.lowest, y.highest, y.closing,
       CAST(y.average - b.average AS DOUBLE) / nullif(CAST(b.average AS DOUBLE), 0) + 0.0 AS average_change_pct
FROM averaged y JOIN dim_series s ON s.series_id = y.series_id
LEFT JOIN averaged b ON b.series_id = y.series_id AND b.year = y.year - 1
