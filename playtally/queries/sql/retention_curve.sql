-- uses: install_cohorts, cohort_activity, export_window
SELECT dd, count(ad) AS active,
    count(*) FILTER (offsets.cohort + dd <= (SELECT last_day FROM export_window)) AS eligible,
    coalesce(100 * active / nullif(eligible, 0), 0) AS pct
FROM (SELECT u, cohort, unnest(range(21))::INTEGER AS dd FROM install_cohorts) offsets
LEFT JOIN cohort_activity USING (u, dd)
GROUP BY dd
