-- dim_series after folding all catalog batches in order.
WITH last_update AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY offer_batch DESC, offer_seq DESC) AS k
    FROM series_catalog WHERE mode = 'update')
  WHERE k = 1),
first_keep AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY offer_batch, offer_seq) AS k
    FROM series_catalog WHERE mode = 'keep')
  WHERE k = 1)
SELECT series_id, series_name, source, unit, frequency, notes FROM last_update
UNION ALL
SELECT series_id, series_name, source, unit, frequency, notes FROM dim_series d
WHERE NOT EXISTS (SELECT 1 FROM last_update u WHERE u.series_id = d.series_id)
UNION ALL
SELECT series_id, series_name, source, unit, frequency, notes FROM first_keep k
WHERE NOT EXISTS (SELECT 1 FROM last_update u WHERE u.series_id = k.series_id)
  AND NOT EXISTS (SELECT 1 FROM dim_series d WHERE d.series_id = k.series_id)
