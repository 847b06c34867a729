-- Each non-null body split into non-blank lines without edge byte-order marks or trailing blanks.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
t AS (SELECT DISTINCT request_id, attempt, body FROM feed_payloads WHERE body IS NOT NULL)
SELECT request_id, attempt,
       list_transform(
         list_filter(regexp_split_to_array(body, '\r\n|[\n\r\x0b\f\x1c\x1d\x1e\x{85}\x{2028}\x{2029}]'),
                     lambda l: trim(l, ws.c) <> ''),
         lambda l: rtrim(trim(l, chr(65279)), ws.c)) AS lines
FROM t, ws
