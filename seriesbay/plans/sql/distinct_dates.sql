-- Distinct dates of the complete delivered rows.
WITH {delivered_rows}
SELECT DISTINCT date_id FROM complete
