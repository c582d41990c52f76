-- uses: selected_players
SELECT filter_id, step, count(*) AS users,
    (2000 * users + gone) // (2 * gone) / 10 AS percent_of_inactive
FROM selected_players
WHERE inactive AND step IS NOT NULL
GROUP BY filter_id, gone, step
