-- uses: calendar, active_days
WITH states AS (
    SELECT d, min(ad) = d AS is_new, max(ad) = d AS is_active, max(ad) >= d - 2 AS is_live,
        bool_or(ad BETWEEN d - 3 AND d - 1) AS was_live
    FROM calendar LEFT JOIN active_days ON ad <= d
    GROUP BY d, u
)
SELECT d, count(*) FILTER (is_live) AS live, count(*) FILTER (is_new) AS first_seen,
    count(*) FILTER (is_active AND NOT is_new AND NOT was_live) AS returned,
    count(*) FILTER (was_live AND NOT is_live) AS lapsed
FROM states
GROUP BY d
