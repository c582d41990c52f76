-- uses: playtime_histogram, tutorial_exits, level_survival, quest_funnel, last_event_distribution
WITH cells AS (
    SELECT filter_id, 'hist' AS kind, bin_start AS place,
        [time_bin, users::VARCHAR, percent_of_inactive || '%'] AS cells
    FROM playtime_histogram
    UNION ALL
    SELECT filter_id, 'tutorial', step, [step::VARCHAR, users::VARCHAR, percent_of_inactive || '%']
    FROM tutorial_exits
    UNION ALL
    SELECT filter_id, 'levels', level,
        [level::VARCHAR, users_remaining::VARCHAR, percent_of_selected_players || '%']
    FROM level_survival
    UNION ALL
    SELECT filter_id, 'quest', quest,
        [quest::VARCHAR, users::VARCHAR, percent_of_quest_1 || '%', conversion_from_previous || '%']
    FROM quest_funnel
    UNION ALL
    SELECT filter_id, 'events', rank, [event, users::VARCHAR, percent_of_inactive || '%']
    FROM last_event_distribution
)
SELECT filter_id, kind, concat('churn_', kind, '_', date_from, '_', date_to) AS export_name,
    row_number() OVER (PARTITION BY filter_id, kind ORDER BY place) AS record_no,
    array_to_string(list_transform(cells, lambda cell: '"' || replace(cell, '"', '""') || '"'), ',')
        AS record
FROM cells JOIN churn_filters USING (filter_id)
