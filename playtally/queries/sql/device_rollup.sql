-- uses: flatten_events
SELECT user_id,
    first(af_id ORDER BY event_timestamp DESC, af_id DESC) FILTER (af_id IS NOT NULL) AS af_id,
    max(event_timestamp) AS last_event_ts,
    max(event_timestamp) FILTER (online_time IS NOT NULL OR event_name = 'user_engagement')
        AS last_heartbeat_ts,
    max(online_time) AS max_online_time,
    coalesce(sum(engagement_ms) FILTER (event_name = 'user_engagement'), 0) / 1000
        AS engagement_seconds,
    max(level) FILTER (event_name = 'level_start') AS max_level,
    count(*) FILTER (quest_position = 'main_quest') AS main_quest_claims,
    first(event_name ORDER BY event_timestamp DESC, event_name DESC) FILTER (is_custom)
        AS last_custom_event
FROM flatten_events
WHERE user_id IS NOT NULL
GROUP BY user_id
