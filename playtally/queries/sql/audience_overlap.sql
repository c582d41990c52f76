-- uses: typed_events, install_reports_load
WITH members AS (
    SELECT DISTINCT user_id, unnest(['day:' || d, 'campaign:' || campaign]) AS audience
    FROM typed_events e LEFT JOIN install_reports_load i ON i.af_id = e.stripped_af_id
    WHERE user_id IS NOT NULL AND d IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY audience) AS users FROM members
)
SELECT a.audience AS audience_a, b.audience AS audience_b, a.users AS users_a, b.users AS users_b,
    count(*) AS shared, users_a + users_b - shared AS combined, shared / combined AS jaccard
FROM sized a JOIN sized b USING (user_id)
WHERE a.audience < b.audience
GROUP BY audience_a, audience_b, users_a, users_b
