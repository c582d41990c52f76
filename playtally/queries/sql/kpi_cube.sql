-- uses: typed_events
SELECT ['d,country,v', 'd,country', 'd,v', 'd', 'country,v', 'country', 'v', 'total']
        [grouping(d, country, v) + 1] AS grain,
    d, country, v, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (event_name = 'first_open') AS new_users,
    count(DISTINCT user_id) FILTER (event_name = 'in_app_purchase') AS payers,
    count(*) FILTER (event_name = 'session_start') AS sessions,
    sum(iap_revenue + ad_revenue) AS revenue
FROM typed_events
WHERE d IS NOT NULL
GROUP BY CUBE (d, country, v)
HAVING count(*) > 0
