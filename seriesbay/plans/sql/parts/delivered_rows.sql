ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
conformed AS (
  SELECT b.load_id, b.ingest_seq, b.received_at,
         nullif(trim(b.series_id, ws.c), '') AS series_id,
         CASE WHEN regexp_matches(b.date_id, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(b.date_id, 1, 10), '%Y-%m-%d') AS DATE) END AS date_id,
         CASE WHEN regexp_matches(trim(b.value, ws.c), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(b.value, ws.c) AS DECIMAL(20,8)) END AS value,
         CASE WHEN regexp_matches(b.release_date, '(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$') THEN CAST(try_strptime(substr(b.release_date, 1, 10), '%Y-%m-%d') AS DATE) END AS release_date,
         coalesce(regexp_matches(trim(b.value, ws.c), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                  AND (TRY_CAST(trim(b.value, ws.c) AS DECIMAL(38,8)) IS NULL
                       OR abs(TRY_CAST(trim(b.value, ws.c) AS DECIMAL(38,8))) >= 1000000000000), false) AS oversized
  FROM observation_batches b, ws),
complete AS (
  SELECT * FROM conformed WHERE series_id IS NOT NULL AND date_id IS NOT NULL AND value IS NOT NULL)
