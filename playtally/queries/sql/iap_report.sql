-- uses: matched_installs, install_events
WITH buyers AS (
    SELECT af_id, count(*) AS bought FROM install_events WHERE event_name = 'in_app_purchase'
    GROUP BY af_id
)
SELECT campaign, country, count(*) AS installs, coalesce(sum(bought), 0)::BIGINT AS purchases,
    count(bought) AS payers, sum(iap_revenue) AS revenue, revenue / nullif(installs, 0) AS arpu,
    revenue / nullif(payers, 0) AS arppu, 100 * payers / nullif(installs, 0) AS conversion_pct,
    100 * count(*) FILTER (bought >= 2) / nullif(payers, 0) AS second_purchase_pct
FROM matched_installs LEFT JOIN buyers USING (af_id)
GROUP BY CUBE (campaign, country)
HAVING count(*) > 0
