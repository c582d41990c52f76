-- uses: timely_events
WITH waits AS (
    SELECT make_timestamp(ts)::DATE AS d, ad_type, status,
        (ts - (
            SELECT max(request.ts)
            FROM timely_events request
            WHERE request.event_name = 'ad_request' AND request.user_id = response.user_id
                AND request.ad_type = response.ad_type
                AND request.ts BETWEEN response.ts - 60000000 AND response.ts
        )) / 1000 AS wait_ms
    FROM timely_events response
    WHERE event_name = 'ad_request_status' AND user_id IS NOT NULL AND ad_type IS NOT NULL
)
SELECT d, ad_type, status, count(*) AS responses, count(wait_ms) AS paired,
    avg(wait_ms) AS avg_wait_ms, max(wait_ms) AS max_wait_ms
FROM waits
GROUP BY d, ad_type, status
