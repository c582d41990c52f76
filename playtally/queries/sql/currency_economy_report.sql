-- uses: typed_events
WITH moves AS (
    SELECT d, user_id, if(event_name = 'earn', coalesce(exact_ad_value, 0), 0) AS earned,
        if(event_name = 'spend', coalesce(exact_ad_value, 0), 0) AS spent
    FROM typed_events
    WHERE user_id IS NOT NULL AND d IS NOT NULL
), holdings AS (
    SELECT day, bool_or(d = day) AS present, sum(earned - spent) AS balance,
        sum(earned) FILTER (d = day) AS earned, sum(spent) FILTER (d = day) AS spent
    FROM moves JOIN (SELECT DISTINCT d AS day FROM moves) ON d <= day
    GROUP BY day, user_id
)
SELECT day AS d, count(*) FILTER (present) AS users, sum(earned)::DOUBLE AS earned,
    sum(spent)::DOUBLE AS spent, sum(balance)::DOUBLE AS supply,
    median(balance::DOUBLE) FILTER (present) AS median_balance,
    count(*) FILTER (present AND balance < 0) AS overdrawn
FROM holdings
GROUP BY day
