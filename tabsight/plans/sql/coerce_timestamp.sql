-- Signup dates of subscribers parsed from the four accepted layouts; rows whose date does not parse are dropped.
WITH t AS (SELECT sub_id, signup_date AS raw, regexp_replace(signup_date, '^\s+|\s+$', '', 'g') AS s FROM subscribers),
p AS (
  SELECT sub_id, raw, CAST(CASE
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')
    WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(s, '%m/%d/%Y')
    WHEN regexp_full_match(s, '[0-9]{1,2} [A-Za-z]{3} [0-9]{4}') THEN try_strptime(s, '%d %b %Y')
  END AS TIMESTAMP) AS signup_ts FROM t
)
SELECT sub_id, raw, signup_ts FROM p WHERE signup_ts IS NOT NULL
