-- uses: daily_kpis, cohort_retention, install_reports_load, matched_installs
WITH reported AS (
    SELECT install_date AS d, count(*) AS total, count(*) FILTER (campaign = 'Organic') AS unpaid,
        count(*) FILTER (af_id IN (SELECT af_id FROM matched_installs)) AS seen
    FROM install_reports_load
    GROUP BY d
)
SELECT d, coalesce(new_users, 0) AS first_open_users, coalesce(size, 0) AS cohort_users,
    first_open_users - cohort_users AS repeat_users, coalesce(total, 0) AS reported_installs,
    coalesce(unpaid, 0) AS organic, coalesce(seen, 0) AS matched,
    reported_installs - cohort_users AS gap
FROM daily_kpis FULL JOIN reported USING (d) LEFT JOIN cohort_retention ON cohort = d
