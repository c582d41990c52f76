-- uses: typed_events
SELECT ad_format AS fmt, count(*) AS imps, round(sum(exact_ad_value), 4)::DOUBLE AS rev
FROM typed_events
WHERE event_name = 'ad_impression_MAX'
GROUP BY fmt
