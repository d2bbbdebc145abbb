-- Early and late halves of subscribers by parsed signup time, then key; unparsed dates dropped.
WITH t AS (SELECT sub_id, regexp_replace(signup_date, '^\s+|\s+$', '', 'g') AS s FROM subscribers),
p AS (
  SELECT sub_id, CAST(CASE
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y')
    WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(s, '%d %b %Y')
  END AS TIMESTAMP) AS signup_ts FROM t
), n AS (
  SELECT sub_id, signup_ts, row_number() OVER (ORDER BY signup_ts, sub_id) AS pos, count(*) OVER () AS m
  FROM p WHERE signup_ts IS NOT NULL
)
SELECT sub_id, signup_ts, CASE WHEN pos <= floor(m / 2) THEN 'early' ELSE 'late' END AS half FROM n
