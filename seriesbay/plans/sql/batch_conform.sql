-- Conformed complete delivered rows, one per ingest_seq.
WITH {delivered_rows}
SELECT DISTINCT load_id, ingest_seq, series_id, date_id, value, release_date FROM complete
