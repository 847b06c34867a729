-- Per load: rows missing a series, date or value after conforming.
WITH {delivered_rows}
SELECT load_id, count(*) AS row_total,
       count(*) FILTER (WHERE series_id IS NULL) AS missing_series,
       count(*) FILTER (WHERE date_id IS NULL) AS missing_date,
       count(*) FILTER (WHERE value IS NULL) AS missing_value,
       count(*) FILTER (WHERE series_id IS NULL OR date_id IS NULL OR value IS NULL) AS dropped,
       count(*) FILTER (WHERE series_id IS NOT NULL AND date_id IS NOT NULL AND value IS NOT NULL) AS kept
FROM conformed GROUP BY load_id
