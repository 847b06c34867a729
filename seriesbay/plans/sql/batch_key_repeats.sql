-- Per load, keys delivered under two or more ingest_seq values.
WITH {delivered_rows},
d AS (SELECT DISTINCT load_id, series_id, date_id, ingest_seq, value FROM complete)
SELECT load_id, series_id, date_id, count(*) AS deliveries, count(DISTINCT value) AS distinct_values,
       arg_max(value, ingest_seq) AS winning_value
FROM d GROUP BY load_id, series_id, date_id HAVING count(*) >= 2
