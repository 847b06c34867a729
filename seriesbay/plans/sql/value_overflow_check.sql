-- Delivered values that are finite numbers of magnitude 10^12 or more.
WITH {delivered_rows}
SELECT DISTINCT c.load_id, c.ingest_seq, b.series_id, b.value AS value_text
FROM conformed c JOIN observation_batches b ON b.ingest_seq = c.ingest_seq
WHERE c.oversized
