-- uses: typed_events
SELECT user_id AS u, min(d) AS cohort
FROM typed_events
WHERE event_name = 'first_open' AND user_id IS NOT NULL AND d IS NOT NULL
GROUP BY u
