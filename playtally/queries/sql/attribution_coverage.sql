-- uses: install_reports_load, device_ids, flatten_events
SELECT CASE WHEN user_id IS NULL THEN 'install_only' WHEN campaign IS NOT NULL THEN 'matched'
        WHEN af_id IS NULL THEN 'no_id' ELSE 'unknown_id' END AS status,
    campaign, count(DISTINCT installs.af_id) AS installs, count(user_id) AS devices,
    coalesce(sum(events), 0)::BIGINT AS events
FROM device_ids
JOIN (SELECT user_id, count(*) AS events FROM flatten_events GROUP BY user_id) USING (user_id)
FULL JOIN install_reports_load installs USING (af_id)
GROUP BY status, campaign
