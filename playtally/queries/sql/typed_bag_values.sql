-- uses: numbered_events, bag_entries
SELECT user_pseudo_id AS user_id, event_timestamp, event_name, bag_entries.* EXCLUDE (event_no)
FROM numbered_events JOIN bag_entries USING (event_no)
