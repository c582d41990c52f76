-- uses: install_reports_load, device_ids, install_events
SELECT af_id, installs.install_date, installs.campaign,
    coalesce(first(country ORDER BY d, ts NULLS LAST, country) FILTER (country IS NOT NULL),
        '(unknown)') AS country,
    devices, count(d) AS events, coalesce(sum(iap_revenue), 0) AS iap_revenue,
    coalesce(sum(ad_revenue), 0) AS ad_revenue
FROM install_reports_load installs
JOIN (SELECT af_id, count(*) AS devices FROM device_ids GROUP BY af_id) USING (af_id)
LEFT JOIN install_events USING (af_id)
GROUP BY af_id, installs.install_date, installs.campaign, devices
