-- Per feature of the usage log: rows, missing minutes and a rounded summary of minutes.
WITH x AS (SELECT feature, CASE WHEN isnan(minutes) THEN NULL ELSE minutes END AS v FROM usage_log)
SELECT feature, count(*) AS rows, count(*) - count(v) AS minutes_missing,
       round(avg(v), 4) AS mean, round(median(v), 4) AS median, round(stddev_samp(v), 4) AS std,
       round(min(v), 4) AS min, round(max(v), 4) AS max, count(*) FILTER (WHERE v < 0) AS negative_minutes
FROM x GROUP BY feature ORDER BY feature
