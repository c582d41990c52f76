-- uses: install_ages
SELECT campaign, dd, count(*) AS installs, count(*) FILTER (mature) AS eligible,
    count(*) FILTER (mature AND played) AS retained,
    100 * retained / nullif(eligible, 0) AS retention_pct,
    coalesce(sum(iap_revenue + ad_revenue) FILTER (mature), 0) AS revenue,
    revenue / nullif(eligible, 0) AS ltv
FROM install_ages
WHERE dd IN (0, 1, 3, 7, 14)
GROUP BY campaign, dd
