-- uses: typed_events
SELECT d, count(DISTINCT user_id) AS dau,
    count(DISTINCT user_id) FILTER (event_name = 'first_open') AS new_users,
    count(*) FILTER (event_name = 'session_start') AS sessions,
    round(sum(if(event_name = 'ad_impression_MAX', exact_ad_value, 0)), 4)::DOUBLE AS iaa_rev,
    round(sum(if(event_name = 'in_app_purchase', exact_amount, 0)), 2)::DOUBLE AS iap_rev,
    count(*) FILTER (event_name = 'ad_impression_MAX') AS impressions,
    count(DISTINCT user_id) FILTER (event_name = 'ad_impression_MAX') AS ad_viewers,
    count(*) FILTER (event_name = 'in_app_purchase') AS iap_events,
    count(DISTINCT user_id) FILTER (event_name = 'in_app_purchase') AS payers
FROM typed_events
WHERE d IS NOT NULL
GROUP BY d
