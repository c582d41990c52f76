-- uses: typed_events
WITH purchases AS (
    SELECT d, product, amount FROM typed_events WHERE event_name = 'in_app_purchase'
), prices AS (
    SELECT product, median(amount) AS price FROM purchases GROUP BY product
)
SELECT d, count(*) AS purchases, count(*) - count(amount) AS unvalued,
    count(*) FILTER (amount IS NULL AND price IS NULL) AS unpriced,
    coalesce(sum(amount), 0) AS reported_rev,
    coalesce(sum(price) FILTER (amount IS NULL), 0) AS missing_rev
FROM purchases LEFT JOIN prices USING (product)
WHERE d IS NOT NULL
GROUP BY d
