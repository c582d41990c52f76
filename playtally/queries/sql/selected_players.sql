-- The players of each saved selection, with the size of the selection.
-- uses: players
SELECT filter_id, players.*, count(*) OVER selection AS selected,
    count(*) FILTER (inactive) OVER selection AS gone
FROM churn_filters
JOIN players ON churn_filters.campaign IN ('All', players.campaign)
    AND (date_from IS NULL OR install_date >= date_from) AND install_date <= date_to
WINDOW selection AS (PARTITION BY filter_id)
