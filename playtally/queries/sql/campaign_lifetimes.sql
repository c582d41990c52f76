-- The mean stay adds up, day by day, the share that stays beyond that day.
-- uses: time_to_churn
WITH days AS (
    SELECT campaign, coalesce(min(survival) FILTER (dd <= day), 1) AS staying,
        max(dd) >= day OR staying = 0 AS known
    FROM time_to_churn, range(14) AS days(day)
    GROUP BY campaign, day
)
SELECT campaign, sum(churned + censored)::BIGINT AS players, sum(churned)::BIGINT AS churned,
    min(dd) FILTER (survival < 0.5 + 1e-12) AS median_days,
    (SELECT if(bool_and(known), sum(staying), NULL) FROM days WHERE days.campaign = t.campaign)
        AS mean_days,
    any_value(logrank_z) AS logrank_z
FROM time_to_churn t
GROUP BY campaign
