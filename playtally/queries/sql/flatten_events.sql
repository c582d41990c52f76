-- uses: timely_events
SELECT user_id, event_name, ts AS event_timestamp, af_id, online_time, engagement_ms, level,
    if(event_name = 'earn', position, NULL) AS quest_position,
    -- The prefix and the names of the events that the analytics SDK sends by itself.
    coalesce(NOT starts_with(event_name, 'firebase_') AND event_name NOT IN (
        'app_clear_data', 'app_exception', 'app_remove', 'app_store_refund',
        'app_store_subscription_cancel', 'app_store_subscription_convert',
        'app_store_subscription_renew', 'app_update', 'dynamic_link_app_open',
        'dynamic_link_first_open', 'error', 'first_open', 'first_visit', 'notification_dismiss',
        'notification_foreground', 'notification_open', 'notification_receive', 'os_update',
        'screen_view', 'session_start', 'user_engagement'
    ), false) AS is_custom
FROM timely_events
