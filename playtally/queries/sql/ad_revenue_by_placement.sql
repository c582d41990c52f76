-- uses: typed_events
SELECT coalesce(ad_placement, '(none)') AS pl, count(*) AS imps,
    round(sum(exact_ad_value), 4)::DOUBLE AS rev
FROM typed_events
WHERE event_name = 'ad_impression_MAX' AND ad_format = 'REWARDED'
GROUP BY pl
