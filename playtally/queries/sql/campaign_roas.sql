-- uses: install_reports_load, install_events, export_window
WITH facts AS (
    SELECT nullif(regexp_replace(campaign, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '')
            AS campaign,
        spend_date AS dated, 0 AS age, cost_micros
    FROM campaign_spend
    WHERE spend_date BETWEEN '2026-06-29' AND '2026-08-01'
    UNION ALL BY NAME
    SELECT campaign, 1 AS installs FROM install_reports_load
    UNION ALL BY NAME
    SELECT campaign, install_date AS dated, age, iap_revenue + ad_revenue AS earned
    FROM install_events
    WHERE age >= 0
), day_returns AS (
    SELECT campaign, n,
        if(sum(cost_micros) > 0, coalesce(sum(earned), 0) / (sum(cost_micros) / 1e6), NULL) AS ratio
    FROM (SELECT *, unnest(range(age, (SELECT last_day FROM export_window) - dated)) n FROM facts)
    GROUP BY campaign, n
), by_day AS (
    SELECT campaign, max(ratio) FILTER (n = 1) AS roas_d1, max(ratio) FILTER (n = 3) AS roas_d3,
        max(ratio) FILTER (n = 7) AS roas_d7, max(ratio) FILTER (n = 14) AS roas_d14,
        (min(n) FILTER (ratio >= 1))::INTEGER AS payback_day
    FROM day_returns
    GROUP BY campaign
), totals AS (
    SELECT campaign, coalesce(sum(cost_micros), 0) / 1e6 AS cost, count(installs) AS installs,
        coalesce(sum(earned), 0) AS revenue
    FROM facts
    GROUP BY campaign
)
SELECT totals.*, cost / nullif(installs, 0) AS cpi, if(cost > 0, revenue / cost, NULL) AS roas,
    by_day.* EXCLUDE (campaign)
FROM totals LEFT JOIN by_day ON totals.campaign IS NOT DISTINCT FROM by_day.campaign
