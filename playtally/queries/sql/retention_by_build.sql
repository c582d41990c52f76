-- uses: typed_events, install_cohorts, cohort_activity, export_window
WITH builds AS (
    SELECT u, min(v) AS v, (SELECT last_day FROM export_window) - min(cohort) AS age
    FROM install_cohorts JOIN typed_events ON user_id = u AND d = cohort
    WHERE event_name = 'first_open'
    GROUP BY u
), counts AS (
    SELECT v, dd, count(*) AS users, count(*) FILTER (age > dd) AS eligible,
        count(ad) FILTER (age > dd) AS retained,
        retained / nullif(eligible, 0) AS p, 1.96::DOUBLE AS z, nullif(eligible, 0) AS n,
        (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM (SELECT *, unnest([1, 3, 7, 14]) AS dd FROM builds) LEFT JOIN cohort_activity USING (u, dd)
    GROUP BY v, dd
)
SELECT v, dd, users, eligible, retained,
    100 * p AS pct, if(p = 0, 0, 100 * (centre - margin)) AS lo, 100 * (centre + margin) AS hi
FROM counts
