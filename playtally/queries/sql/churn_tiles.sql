-- uses: selected_players
SELECT filter_id, count(inactive) AS matched, count(*) FILTER (inactive) AS inactive,
    (2000 * count(*) FILTER (inactive) + matched) // nullif(2 * matched, 0) / 10 AS inactive_pct,
    count(*) FILTER (NOT inactive) AS active, count(DISTINCT selected_players.campaign) AS campaigns
FROM churn_filters LEFT JOIN selected_players USING (filter_id)
GROUP BY filter_id
