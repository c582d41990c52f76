-- uses: matched_installs, install_events
SELECT i.install_date, i.campaign, i.country, age,
    row_number() OVER (PARTITION BY af_id ORDER BY d, ts NULLS LAST, amount NULLS LAST) AS nth,
    amount
FROM matched_installs i JOIN install_events USING (af_id)
WHERE event_name = 'in_app_purchase'
