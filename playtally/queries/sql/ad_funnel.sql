-- uses: typed_events
SELECT d, ad_type, count(*) FILTER (event_name = 'ad_request') AS requests,
    count(*) FILTER (event_name = 'ad_request_status' AND status = 'success') AS fills,
    count(*) FILTER (event_name = 'ad_show') AS shows
FROM typed_events
WHERE event_name IN ('ad_request', 'ad_request_status', 'ad_show')
    AND d IS NOT NULL AND ad_type IS NOT NULL
GROUP BY d, ad_type
