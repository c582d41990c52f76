-- The events in the export window whose clock is plausible.
-- uses: typed_events, export_window
SELECT *
FROM typed_events
WHERE shard >= (SELECT replace(first_day::VARCHAR, '-', '') FROM export_window)
    AND shard <= (SELECT replace(last_day::VARCHAR, '-', '') FROM export_window)
    AND ts >= (SELECT epoch_us(first_day - 1) FROM export_window)
    AND ts <= (SELECT epoch_us(last_day + 2) FROM export_window)
