-- uses: cohort_activity
SELECT cohort, count(DISTINCT u) AS size,
    (2000 * count(DISTINCT u) FILTER (dd = 1) + size) // (2 * size) / 10 AS d1,
    (2000 * count(DISTINCT u) FILTER (dd = 3) + size) // (2 * size) / 10 AS d3,
    (2000 * count(DISTINCT u) FILTER (dd = 7) + size) // (2 * size) / 10 AS d7,
    (2000 * count(DISTINCT u) FILTER (dd = 14) + size) // (2 * size) / 10 AS d14
FROM cohort_activity
GROUP BY cohort
