-- First and second half of the usage log by arrival order (received time, then event id).
WITH n AS (SELECT event_id, received_ts, row_number() OVER (ORDER BY received_ts, event_id) AS pos, count(*) OVER () AS m FROM usage_log)
SELECT event_id, received_ts, CASE WHEN pos <= floor(m / 2) THEN 'first' ELSE 'second' END AS half FROM n
