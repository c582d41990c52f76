-- uses: typed_events, export_window
WITH originals AS (
    SELECT * EXCLUDE (shard), min(shard) AS first_shard FROM app_events GROUP BY ALL
)
SELECT shard, count(*) AS events, count(*) - count(d) AS undated,
    count(d) FILTER (event_date < shard) AS late,
    count(*) - count(*) FILTER (
        ts BETWEEN (SELECT epoch_us(first_day - 1) FROM export_window)
            AND (SELECT epoch_us(last_day + 2) FROM export_window)
    ) AS bad_clock,
    count(*) - count(user_id) AS no_device,
    count(*) - (SELECT count(*) FROM originals WHERE first_shard = shard) AS repeats
FROM typed_events
GROUP BY shard
