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
    WHERE taken.step = reached.step + 1 AND taken.ts >= reached.ts
    GROUP BY ALL
), chains AS (
    SELECT user_id, make_timestamp(entry_ts)::DATE AS d, entry_ts + 86400000000 AS deadline,
        count(*) FILTER (ts <= entry_ts + 86400000000) AS timely, count(*) AS ever
    FROM reached
    GROUP BY user_id, entry_ts
), stopped AS (
    SELECT d, user_id, (timely + 1)::INTEGER AS step,
        CASE WHEN ever > timely THEN 'late'
            WHEN deadline >= (SELECT max(ts) FROM taken) THEN 'pending'
            WHEN last_seen > deadline THEN 'stayed'
            ELSE 'left' END AS reason
    FROM chains JOIN (SELECT user_id, max(ts) AS last_seen FROM taken GROUP BY ALL) USING (user_id)
    WHERE timely < 5
)
SELECT d, step, reason, count(*) AS entries, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY d, step) AS share
FROM stopped
GROUP BY d, step, reason
