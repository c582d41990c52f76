-- uses: players, install_reports_load, export_window
SELECT coalesce(min(install_date), DATE '2026-06-29') AS min_date,
    coalesce(max(install_date), DATE '2026-08-01') AS max_date,
    (SELECT count(*) FROM install_reports_load) AS af_installs, count(*) AS matched_players,
    coalesce(list(DISTINCT campaign ORDER BY campaign), []) AS campaigns,
    (SELECT replace(first_day || '..' || last_day, '-', '') FROM export_window) AS event_window,
    72 AS inactivity_hours, 1 AS lag_days
FROM players
