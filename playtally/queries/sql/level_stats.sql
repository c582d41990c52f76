-- uses: typed_events
WITH levels AS (
    SELECT lvl, count(DISTINCT user_id) FILTER (event_name = 'level_start') AS starters,
        count(*) FILTER (event_name = 'level_win') AS wins,
        count(*) FILTER (event_name = 'level_lose') AS losses,
        list(try_cast(time_play::VARCHAR AS DECIMAL(32, 12))) FILTER (event_name = 'level_win')
            AS times
    FROM typed_events
    WHERE event_name IN ('level_start', 'level_win', 'level_lose') AND lvl BETWEEN 1 AND 60
    GROUP BY lvl
), sums AS (
    SELECT *, replace(list_sum(times)::VARCHAR, '.', '')::HUGEINT AS picoseconds,
        list_count(times) * 100000000000 AS per_tenth
    FROM levels
)
SELECT lvl, starters, wins, losses,
    sign(picoseconds) * ((2 * abs(picoseconds) + per_tenth) // (2 * per_tenth)) / 10 AS avg_win_time
FROM sums
