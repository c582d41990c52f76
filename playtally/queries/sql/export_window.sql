-- uses: typed_events
SELECT min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS days, count(*) AS total_rows,
    count(*) - count(d) AS undated_rows,
    count(*) - count(*) FILTER (
        shard BETWEEN (SELECT min(event_date) FROM typed_events WHERE d IS NOT NULL)
            AND (SELECT max(event_date) FROM typed_events WHERE d IS NOT NULL)
    ) AS outside_rows
FROM typed_events
