-- uses: numbered_events
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY event_name) AS named_alike FROM numbered_events
), entries AS (
    SELECT *, 'event_params' AS bag, unnest(event_params) AS entry FROM counted
    UNION ALL
    SELECT *, 'user_properties', unnest(user_properties) FROM counted
)
SELECT event_name, bag, entry.key AS entry_key, count(*) AS entries,
    count(DISTINCT event_no) AS events,
    count(entry.value.string_value) AS string_values, count(entry.value.int_value) AS int_values,
    count(entry.value.float_value) AS float_values,
    count(entry.value.double_value) AS double_values,
    count(*) FILTER (
        entry.value.string_value IS NULL AND entry.value.int_value IS NULL
        AND entry.value.float_value IS NULL AND entry.value.double_value IS NULL
    ) AS empty_values,
    100 * events / max(named_alike) AS coverage_pct,
    min(shard) AS first_shard, max(shard) AS last_shard
FROM entries
GROUP BY event_name, bag, entry_key
