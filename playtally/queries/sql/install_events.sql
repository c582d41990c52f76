-- The dated events of each matched install, with their age.
-- uses: install_reports_load, device_ids, typed_events
SELECT installs.*, (d - install_date)::INTEGER AS age, typed_events.* EXCLUDE (af_id)
FROM install_reports_load installs
JOIN device_ids USING (af_id)
JOIN typed_events ON typed_events.user_id = device_ids.user_id
WHERE d IS NOT NULL
