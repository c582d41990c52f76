-- uses: daily_kpis, daily_arpdau
WITH last_full AS (SELECT * FROM daily_arpdau ORDER BY d DESC LIMIT 1 OFFSET 1)
SELECT coalesce(sum(new_users), 0)::BIGINT AS installs,
    coalesce(sum(iap_rev), 0) AS iap_rev, coalesce(sum(iaa_rev), 0) AS iaa_rev,
    coalesce(sum(iap_rev), 0) + coalesce(sum(iaa_rev), 0) AS total_rev,
    first(d ORDER BY dau DESC, d) AS peak_day, max(dau) AS peak_dau,
    (SELECT d FROM last_full) AS last_full_day, (SELECT dau FROM last_full) AS last_full_dau,
    (SELECT arpdau FROM last_full) AS last_full_arpdau
FROM daily_kpis
