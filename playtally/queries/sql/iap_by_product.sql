-- uses: typed_events
SELECT product, regexp_replace(product, 'com\.example\.', '') AS label, count(*) AS buys,
    count(DISTINCT user_id) AS buyers, round(sum(exact_amount), 2)::DOUBLE AS rev
FROM typed_events
WHERE event_name = 'in_app_purchase'
GROUP BY product
