-- uses: active_days
WITH counted AS (
    SELECT d, u, count(*)::INTEGER AS days_active
    FROM (SELECT DISTINCT ad AS d FROM active_days) JOIN active_days ON d - ad BETWEEN 0 AND 27
    GROUP BY d, u
)
SELECT d, days_active, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY d) AS share
FROM counted
GROUP BY d, days_active
