-- Every frequent pattern is grown in every session, from the earliest time at which it is complete.
-- uses: flatten_events, play_sessions, device_rollup
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS session, user_id, start_ts, end_ts,
        start_ts = max(start_ts) OVER (PARTITION BY user_id)
            AND coalesce(last_heartbeat_ts, last_event_ts)
                < (SELECT max(event_timestamp) FROM flatten_events) - 72 * 3600000000 AS is_exit
    FROM play_sessions JOIN device_rollup USING (user_id)
), totals AS (
    SELECT count(*) AS all_sessions, count(*) FILTER (is_exit) AS all_exits FROM numbered
), steps AS MATERIALIZED (
    SELECT session, event_timestamp AS ts, event_name
    FROM numbered JOIN flatten_events USING (user_id)
    WHERE event_timestamp BETWEEN start_ts AND end_ts AND is_custom
        AND event_name NOT IN ('ad_impression', 'ad_impression_rocket')
), matches AS (
    SELECT []::VARCHAR[] AS pattern, session, is_exit, start_ts - 1 AS ts FROM numbered
    UNION ALL
    SELECT *
    FROM (
        SELECT list_append(pattern, event_name) AS longer, session, is_exit, min(steps.ts)
        FROM matches JOIN steps USING (session)
        WHERE steps.ts > matches.ts
        GROUP BY ALL
    )
    QUALIFY count(*) FILTER (is_exit) OVER (PARTITION BY longer) * 100
        >= (SELECT greatest(all_exits, 1000) FROM totals)
)
SELECT pattern, count(*) FILTER (is_exit) AS exits, count(*) AS sessions,
    exits / any_value(all_exits) AS exit_share,
    exit_share / (sessions / any_value(all_sessions)) AS lift
FROM matches, totals
WHERE len(pattern) > 0
GROUP BY pattern
