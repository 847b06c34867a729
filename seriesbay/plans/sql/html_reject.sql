-- Per distinct attempt: whether the body is a web page.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
t AS (SELECT DISTINCT request_id, attempt, lower(ltrim(body, ws.c)) AS h FROM feed_payloads, ws)
SELECT request_id, attempt,
       coalesce(starts_with(h, '<!doctype') OR contains(substr(h, 1, 2000), '<html') OR contains(substr(h, 1, 2000), '<head'), false) AS is_html
FROM t
