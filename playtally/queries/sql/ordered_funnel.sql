-- uses: flatten_events
WITH RECURSIVE taken AS MATERIALIZED (
    SELECT DISTINCT user_id, event_timestamp AS ts, if(quest_position = 'main_quest', 4,
        CASE event_name WHEN 'session_start' THEN 1 WHEN 'level_start' THEN 2
            WHEN 'level_win' THEN 3 WHEN 'in_app_purchase' THEN 5 END) AS step
    FROM flatten_events
    WHERE user_id IS NOT NULL
), reached AS (
    SELECT user_id, ts AS entry_ts, step, ts FROM taken WHERE step = 1
    UNION ALL
    SELECT user_id, entry_ts, taken.step, min(taken.ts)
    FROM reached JOIN taken USING (user_id)
    WHERE taken.step = reached.step + 1 AND taken.ts BETWEEN reached.ts AND entry_ts + 86400000000
    GROUP BY ALL
), counted AS (
    SELECT make_timestamp(entry_ts)::DATE AS d, wanted::INTEGER AS step_no,
        count(*) FILTER (step = wanted) AS entries,
        count(DISTINCT user_id) FILTER (step = wanted) AS users,
        avg(ts - entry_ts) FILTER (step = wanted) / 1e6 AS avg_seconds
    FROM reached, range(1, 6) AS steps(wanted)
    GROUP BY ALL
)
SELECT d, step_no AS step, entries, users,
    entries / nullif(lag(entries) OVER (PARTITION BY d ORDER BY step_no), 0) AS conversion,
    avg_seconds
FROM counted
