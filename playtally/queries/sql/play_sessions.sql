-- uses: flatten_events
SELECT user_id, start_ts, max(event_timestamp) AS end_ts, count(*) AS events,
    count(*) FILTER (event_name = 'level_start') AS levels_started,
    count(*) FILTER (event_name = 'ad_impression_MAX') AS impressions,
    count(*) FILTER (event_name = 'in_app_purchase') AS purchases,
    coalesce(sum(engagement_ms) FILTER (event_name = 'user_engagement'), 0) / 1000
        AS engagement_seconds
FROM (
    SELECT *, max(event_timestamp) FILTER (event_name = 'session_start')
        OVER (PARTITION BY user_id ORDER BY event_timestamp) AS start_ts
    FROM flatten_events
)
WHERE user_id IS NOT NULL AND start_ts IS NOT NULL
GROUP BY user_id, start_ts
