-- uses: device_summaries, device_ids, install_reports_load
WITH stays AS (
    SELECT campaign, bool_and(inactive) AS gone,
        greatest(make_timestamp(max(last_activity_ts))::DATE - install_date, 0)::INTEGER AS duration
    FROM install_reports_load JOIN device_ids USING (af_id) JOIN device_summaries USING (user_id)
    GROUP BY device_ids.af_id, install_date, campaign
), grid AS (
    SELECT label, dd,
        count(*) FILTER (duration >= dd) AS n,
        count(*) FILTER (duration = dd AND gone) AS d,
        count(*) FILTER (campaign = label AND duration >= dd) AS at_risk,
        count(*) FILTER (campaign = label AND duration = dd AND gone) AS churned,
        count(*) FILTER (campaign = label AND duration = dd AND NOT gone) AS censored
    FROM stays, (SELECT DISTINCT campaign AS label FROM stays),
        (SELECT DISTINCT duration AS dd FROM stays)
    GROUP BY label, dd
), curves AS (
    SELECT *, product(1 - churned / nullif(at_risk, 0)) OVER so_far AS survival,
        1.96 * sqrt(sum(churned / nullif(at_risk * (at_risk - churned), 0)) OVER so_far) AS margin,
        sum(churned - d * at_risk / n) OVER whole / sqrt(nullif(
            sum(d * (n - d) * at_risk * (n - at_risk) / nullif(n * n * (n - 1), 0)) OVER whole, 0
        )) AS logrank_z
    FROM grid
    WINDOW whole AS (PARTITION BY label), so_far AS (PARTITION BY label ORDER BY dd)
)
SELECT label AS campaign, dd, at_risk, churned, censored, survival,
    if(survival > 0, greatest(survival * (1 - margin), 0), NULL) AS lo,
    if(survival > 0, least(survival * (1 + margin), 1), NULL) AS hi, logrank_z
FROM curves
WHERE churned + censored > 0
