-- uses: typed_events
SELECT v, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (af_id != '') AS with_af_id,
    count(DISTINCT user_id) FILTER (player_id != '') AS with_player_id,
    count(DISTINCT user_id) FILTER (online_time IS NOT NULL) AS with_online_time,
    count(DISTINCT user_id) FILTER (event_name = 'tutorial_step') AS with_tutorial,
    count(*) FILTER (event_name = 'in_app_purchase') AS purchases,
    count(amount) FILTER (event_name = 'in_app_purchase') AS valued_purchases
FROM typed_events
GROUP BY v
