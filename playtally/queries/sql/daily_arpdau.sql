-- uses: daily_kpis
SELECT d, dau, coalesce(iap_rev, 0) + coalesce(iaa_rev, 0) AS revenue,
    revenue / nullif(dau, 0) AS arpdau, d = (SELECT max(d) FROM daily_kpis) AS is_partial
FROM daily_kpis
