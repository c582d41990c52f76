-- uses: typed_events
WITH refreshes AS (
    SELECT 'new' AS refresh, * FROM typed_events
    UNION ALL
    SELECT 'old', * FROM typed_events WHERE shard < (SELECT max(shard) FROM typed_events)
), daily AS (
    SELECT refresh, d, count(DISTINCT user_id) AS dau,
        count(DISTINCT user_id) FILTER (event_name = 'first_open') AS new_users,
        count(*) FILTER (event_name = 'session_start') AS sessions,
        round(sum(if(event_name = 'ad_impression_MAX', exact_ad_value, 0)), 4)::DOUBLE AS iaa_rev,
        round(sum(if(event_name = 'in_app_purchase', exact_amount, 0)), 2)::DOUBLE AS iap_rev,
        count(*) FILTER (event_name = 'ad_impression_MAX') AS impressions,
        count(DISTINCT user_id) FILTER (event_name = 'ad_impression_MAX') AS ad_viewers,
        count(*) FILTER (event_name = 'in_app_purchase') AS iap_events,
        count(DISTINCT user_id) FILTER (event_name = 'in_app_purchase') AS payers
    FROM refreshes
    WHERE d IS NOT NULL
    GROUP BY refresh, d
), figures AS (
    SELECT * FROM daily UNPIVOT INCLUDE NULLS (figure FOR measure IN (
        dau, new_users, sessions, iaa_rev, iap_rev, impressions, ad_viewers, iap_events, payers
    ))
)
SELECT d, measure, earlier.figure AS old_value, later.figure AS new_value,
    earlier.figure IS DISTINCT FROM later.figure AS changed, d = max(d) OVER () AS was_partial
FROM figures earlier JOIN figures later USING (d, measure)
WHERE earlier.refresh = 'old' AND later.refresh = 'new'
