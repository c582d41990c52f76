-- Every event with its day, build, revenue and the bag values that the reports use.
-- uses: numbered_events, bag_entries
WITH params AS (
    SELECT event_no,
        max(as_number) FILTER (entry_key = 'value') AS ad_value,
        max(as_integer) FILTER (entry_key = 'value') AS currency,
        max(as_text) FILTER (entry_key = 'ad_format') AS ad_format,
        max(as_text) FILTER (entry_key = 'ad_placement') AS ad_placement,
        max(as_text) FILTER (entry_key = 'ad_type') AS ad_type,
        max(as_text) FILTER (entry_key = 'status') AS status,
        max(as_text) FILTER (entry_key = 'product_id') AS product,
        max(as_text) FILTER (entry_key = 'position') AS position,
        max(as_integer) FILTER (entry_key = 'level') AS lvl,
        max(as_loose) FILTER (entry_key = 'level') AS level,
        max(as_number) FILTER (entry_key = 'time_play') AS time_play,
        max(as_loose) FILTER (entry_key = 'engagement_time_msec') AS engagement_ms,
        max(as_integer) FILTER (entry_key = 'step') AS step
    FROM bag_entries
    WHERE bag = 'event_params'
    GROUP BY event_no
), properties AS (
    SELECT event_no,
        max(as_text) FILTER (entry_key = 'appsflyer_id') AS af_id,
        max(as_text) FILTER (entry_key = 'player_id') AS player_id,
        max(as_loose) FILTER (entry_key = 'online_time') AS online_time
    FROM bag_entries
    WHERE bag = 'user_properties'
    GROUP BY event_no
)
SELECT shard, event_date, event_timestamp AS ts, event_name, user_pseudo_id AS user_id,
    geo.country AS country, params.* EXCLUDE (event_no), properties.* EXCLUDE (event_no),
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
        THEN try_strptime(event_date, '%Y%m%d')::DATE END AS d,
    CASE WHEN regexp_full_match(app_info.version, ' *[+-]?[0-9]+ *')
        THEN try_cast(app_info.version AS BIGINT) END AS v,
    regexp_replace(af_id, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS stripped_af_id,
    if(isfinite(event_value_in_usd), event_value_in_usd, NULL) AS amount,
    try_cast(amount::VARCHAR AS DECIMAL(32, 12)) AS exact_amount,
    try_cast(ad_value::VARCHAR AS DECIMAL(32, 12)) AS exact_ad_value,
    if(event_name = 'in_app_purchase', coalesce(amount, 0), 0) AS iap_revenue,
    if(event_name = 'ad_impression_MAX', coalesce(ad_value, 0), 0) AS ad_revenue
FROM numbered_events LEFT JOIN params USING (event_no) LEFT JOIN properties USING (event_no)
