-- uses: typed_events
SELECT d, v, count(DISTINCT user_id) AS users
FROM typed_events
WHERE d IS NOT NULL AND v IS NOT NULL
GROUP BY d, v
