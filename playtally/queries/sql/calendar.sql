-- Every day of the export window.
-- uses: export_window
SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS d FROM export_window
