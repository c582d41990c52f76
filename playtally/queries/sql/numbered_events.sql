-- The event log with a number per row, since rows have no ID and may repeat.
SELECT row_number() OVER (ORDER BY app_events) AS event_no, * FROM app_events
