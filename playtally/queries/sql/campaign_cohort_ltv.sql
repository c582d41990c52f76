-- uses: install_ages
SELECT campaign, install_date, dd, count(*) AS installs, sum(iap_revenue) AS iap_revenue,
    sum(ad_revenue) AS ad_revenue, avg(iap_revenue + ad_revenue) AS ltv
FROM install_ages
WHERE mature
GROUP BY campaign, install_date, dd
