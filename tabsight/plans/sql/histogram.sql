-- Usage minutes in 40 equal-width bins over their range; the maximum falls in bin 40.
WITH x AS (SELECT CASE WHEN isnan(minutes) THEN NULL ELSE minutes END AS v FROM usage_log),
r AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 40 AS w FROM x),
b AS (SELECT CAST(CASE WHEN r.w > 0 THEN least(floor((x.v - r.lo) / r.w) + 1, 40) ELSE 1 END AS INTEGER) AS bin
      FROM x, r WHERE x.v IS NOT NULL),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(s.bin AS INTEGER) AS bin, r.lo + (s.bin - 1) * r.w AS bin_lo, r.lo + s.bin * r.w AS bin_hi, coalesce(c.n, 0) AS "count"
FROM range(1, 41) s(bin) CROSS JOIN r LEFT JOIN c ON c.bin = s.bin ORDER BY s.bin
