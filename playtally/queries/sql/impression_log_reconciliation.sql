-- uses: typed_events
WITH logs AS (
    SELECT *, bool_or(event_name = 'ad_impression_MAX') OVER (PARTITION BY d, user_id) AS in_max
    FROM typed_events
    WHERE event_name IN ('ad_impression_MAX', 'ad_impression', 'ad_impression_rocket')
        AND d IS NOT NULL
), grid AS (
    SELECT DISTINCT d,
        unnest(['ad_impression_MAX', 'ad_impression', 'ad_impression_rocket']) AS event_name
    FROM logs
), counts AS (
    SELECT d, event_name, count(shard) AS imps, count(DISTINCT user_id) AS viewers,
        coalesce(sum(ad_value), 0) AS rev,
        count(DISTINCT user_id) FILTER (NOT in_max) AS viewers_not_in_max
    FROM grid LEFT JOIN logs USING (d, event_name)
    GROUP BY d, event_name
)
SELECT counts.*, counts.imps / nullif(counted.imps, 0) AS imps_ratio,
    counts.rev / nullif(counted.rev, 0) AS rev_ratio
FROM counts JOIN counts counted ON counted.d = counts.d AND counted.event_name = 'ad_impression_MAX'
