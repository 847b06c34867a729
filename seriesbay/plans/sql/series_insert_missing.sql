-- dim_series plus absent series from their earliest keep offer.
WITH first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY offer_batch, offer_seq) AS k
    FROM series_catalog WHERE mode = 'keep')
  WHERE k = 1)
SELECT series_id, series_name, source, unit, frequency, notes FROM dim_series
UNION ALL
SELECT series_id, series_name, source, unit, frequency, notes FROM first f WHERE NOT EXISTS (SELECT 1 FROM dim_series d WHERE d.series_id = f.series_id)
