-- dim_date plus the batch's unseen dates with calendar attributes.
WITH {delivered_rows}
SELECT date_id, year, quarter, month FROM dim_date
UNION ALL
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter, CAST(month(date_id) AS INTEGER) AS month FROM (SELECT DISTINCT date_id FROM complete) n
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_id = n.date_id)
