-- Per load: its receipt time, stamped on every fact it writes.
SELECT load_id, (max(received_at) AT TIME ZONE 'UTC') AS fetched_at FROM observation_batches GROUP BY load_id
