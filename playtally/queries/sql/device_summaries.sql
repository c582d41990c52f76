-- uses: device_rollup, flatten_events
SELECT user_id, af_id,
    coalesce(last_heartbeat_ts, last_event_ts)
        < (SELECT max(event_timestamp) FROM flatten_events) - 72 * 3600000000 AS inactive,
    coalesce(try_cast(round(if(max_online_time != 0, max_online_time, engagement_seconds))
        AS BIGINT), 0) AS playtime_seconds,
    coalesce(try_cast(round(max_level) AS BIGINT), 0) AS max_level,
    main_quest_claims, last_custom_event,
    coalesce(last_heartbeat_ts, last_event_ts) AS last_activity_ts
FROM device_rollup
WHERE af_id IS NOT NULL
