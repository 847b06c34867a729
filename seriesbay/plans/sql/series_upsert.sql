-- dim_series after the update offers: the last offer per series wins.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY offer_batch DESC, offer_seq DESC) AS k
    FROM series_catalog WHERE mode = 'update')
  WHERE k = 1)
SELECT series_id, series_name, source, unit, frequency, notes FROM dim_series d WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.series_id = d.series_id)
UNION ALL
SELECT series_id, series_name, source, unit, frequency, notes FROM last
