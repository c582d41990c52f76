-- uses: ad_funnel
SELECT d, ad_type, coalesce(requests, 0) AS requests, coalesce(fills, 0) AS fills,
    coalesce(shows, 0) AS shows, 100 * fills / nullif(requests, 0) AS fill_pct
FROM (SELECT DISTINCT d, unnest(['inter', 'rewarded']) AS ad_type FROM ad_funnel)
LEFT JOIN ad_funnel USING (d, ad_type)
