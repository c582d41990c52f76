-- uses: flatten_events
WITH claims AS (
    SELECT row_number() OVER device AS quest,
        (event_timestamp - lag(event_timestamp, 1, first_ts) OVER device) / 1e6 AS gap
    FROM (
        SELECT *, min(event_timestamp) OVER (PARTITION BY user_id) AS first_ts FROM flatten_events
    )
    WHERE user_id IS NOT NULL AND quest_position = 'main_quest'
    WINDOW device AS (PARTITION BY user_id ORDER BY event_timestamp)
)
SELECT quest, count(*) AS devices, avg(gap) AS avg_gap_seconds, median(gap) AS median_gap_seconds
FROM claims
GROUP BY quest
