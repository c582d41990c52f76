-- Each matched install at every age from 0 to 20 days: whether it played, and its revenue so far.
-- uses: matched_installs, install_events, export_window
SELECT i.af_id, i.campaign, i.country, i.install_date, dd,
    (SELECT last_day FROM export_window) - i.install_date > dd AS mature,
    count(*) FILTER (age = dd) > 0 AS played,
    coalesce(sum(e.iap_revenue), 0) AS iap_revenue, coalesce(sum(e.ad_revenue), 0) AS ad_revenue
FROM (SELECT *, unnest(range(21))::INTEGER AS dd FROM matched_installs) i
LEFT JOIN install_events e ON e.af_id = i.af_id AND age BETWEEN 0 AND dd
GROUP BY i.af_id, i.campaign, i.country, i.install_date, dd
