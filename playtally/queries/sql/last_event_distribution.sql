-- uses: selected_players
SELECT filter_id, coalesce(nullif(last_custom_event, ''), '(no custom event)') AS event,
    count(*) AS users, (2000 * users + gone) // (2 * gone) / 10 AS percent_of_inactive,
    row_number() OVER (PARTITION BY filter_id ORDER BY users DESC, event)::INTEGER AS rank,
    rank <= 20 AS in_top
FROM selected_players
WHERE inactive
GROUP BY filter_id, gone, event
