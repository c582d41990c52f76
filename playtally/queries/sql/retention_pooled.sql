-- uses: install_ages
WITH counts AS (
    SELECT campaign, country, dd, count(DISTINCT install_date) FILTER (mature) AS cohorts,
        count(*) FILTER (mature) AS size, count(*) FILTER (mature AND played) AS retained,
        retained / nullif(size, 0) AS p, 1.96::DOUBLE AS z, nullif(size, 0) AS n,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM install_ages
    WHERE dd IN (1, 3, 7, 14)
    GROUP BY CUBE (campaign, country), dd
)
SELECT campaign, country, dd, cohorts, size, retained,
    100 * p AS pct, if(p = 0, 0, 100 * (centre - margin)) AS lo, 100 * (centre + margin) AS hi
FROM counts
