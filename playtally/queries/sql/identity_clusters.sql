-- uses: typed_events
WITH RECURSIVE links AS (
    SELECT DISTINCT user_id, nullif(stripped_af_id, '') AS af_id
    FROM typed_events
    WHERE user_id IS NOT NULL
), reached (user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reached.user_id, far.user_id
    FROM reached JOIN links near ON near.user_id = other JOIN links far ON far.af_id = near.af_id
)
SELECT reached.user_id, min(other) AS cluster_id, count(DISTINCT other) AS devices,
    count(DISTINCT af_id) AS attribution_ids
FROM reached JOIN links ON links.user_id = other
GROUP BY reached.user_id
