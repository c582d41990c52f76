-- The days on which each user has any event.
-- uses: typed_events
SELECT DISTINCT user_id AS u, d AS ad FROM typed_events WHERE user_id IS NOT NULL AND d IS NOT NULL
