-- One row per matched install, with its devices merged.
-- uses: device_summaries, device_ids, install_reports_load, timely_events
SELECT install_date, campaign, bool_and(inactive) AS inactive,
    max(playtime_seconds) AS playtime_seconds, max(max_level) AS max_level,
    sum(main_quest_claims)::BIGINT AS main_quest_claims,
    first(last_custom_event ORDER BY last_activity_ts DESC, last_custom_event DESC)
        FILTER (last_custom_event IS NOT NULL) AS last_custom_event,
    max(step) AS step
FROM install_reports_load
JOIN device_ids USING (af_id)
JOIN device_summaries USING (user_id)
LEFT JOIN (
    SELECT user_id, max(step) AS step FROM timely_events WHERE event_name = 'tutorial_step'
    GROUP BY user_id
) USING (user_id)
GROUP BY device_ids.af_id, install_date, campaign
