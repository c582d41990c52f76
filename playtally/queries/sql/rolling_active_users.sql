-- uses: calendar, active_days
SELECT d, count(DISTINCT u) FILTER (ad = d) AS dau, count(DISTINCT u) FILTER (ad > d - 7) AS wau,
    count(DISTINCT u) AS mau, dau / nullif(mau, 0) AS stickiness
FROM calendar LEFT JOIN active_days ON ad BETWEEN d - 27 AND d
GROUP BY d
