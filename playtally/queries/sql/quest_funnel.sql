-- uses: selected_players
WITH steps AS (
    SELECT filter_id, quest, count(*) AS users, first(users) OVER funnel AS at_first,
        lag(users, 1, users) OVER funnel AS at_previous
    FROM (SELECT *, unnest(generate_series(1, main_quest_claims)) AS quest FROM selected_players)
    GROUP BY filter_id, quest
    WINDOW funnel AS (PARTITION BY filter_id ORDER BY quest)
)
SELECT filter_id, quest, users,
    (2000 * users + at_first) // (2 * at_first) / 10 AS percent_of_quest_1,
    (2000 * users + at_previous) // (2 * at_previous) / 10 AS conversion_from_previous
FROM steps
