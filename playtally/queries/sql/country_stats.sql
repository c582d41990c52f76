-- uses: typed_events
SELECT country, count(DISTINCT user_id) AS users,
    round(coalesce(sum(CASE event_name
        WHEN 'in_app_purchase' THEN exact_amount WHEN 'ad_impression_MAX' THEN exact_ad_value
    END), 0), 2)::DOUBLE AS rev,
    1000 * rev / nullif(users, 0) AS rev_per_1k
FROM typed_events
GROUP BY country
