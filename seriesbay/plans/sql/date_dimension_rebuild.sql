-- Every date of dim_date or the facts with calendar attributes computed.
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter, CAST(month(date_id) AS INTEGER) AS month
FROM (SELECT date_id FROM dim_date UNION SELECT date_id FROM fact_observation) d
WHERE date_id IS NOT NULL
