-- uses: selected_players
SELECT filter_id, level, count(*) AS users_remaining,
    (2000 * users_remaining + selected) // (2 * selected) / 10 AS percent_of_selected_players
FROM (SELECT *, unnest(generate_series(1, max_level)) AS level FROM selected_players)
GROUP BY filter_id, selected, level
