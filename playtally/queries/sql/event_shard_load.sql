WITH judged AS (
    SELECT *, CASE
        WHEN NOT regexp_full_match(event_date, '[0-9]{8}') OR event_date < '0001'
            OR try_strptime(event_date, '%Y%m%d') IS NULL THEN 'bad_date'
        WHEN coalesce(event_name, '') = '' THEN 'no_name'
        WHEN event_timestamp IS NULL THEN 'no_timestamp'
    END AS reason
    FROM app_events
)
SELECT shard, count(*) FILTER (reason IS NULL) AS accepted,
    count(*) FILTER (reason = 'bad_date') AS bad_date,
    count(*) FILTER (reason = 'no_name') AS no_name,
    count(*) FILTER (reason = 'no_timestamp') AS no_timestamp,
    coalesce(sum(len(event_params)) FILTER (reason IS NULL), 0)::BIGINT AS param_entries,
    coalesce(sum(len(user_properties)) FILTER (reason IS NULL), 0)::BIGINT AS property_entries
FROM judged
GROUP BY shard
