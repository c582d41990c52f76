-- uses: typed_events
SELECT event_name, position, count(*) AS events, count(DISTINCT user_id) AS users,
    try_cast(sum(currency) AS BIGINT) AS amount
FROM typed_events
WHERE event_name IN ('earn', 'spend')
GROUP BY event_name, position
