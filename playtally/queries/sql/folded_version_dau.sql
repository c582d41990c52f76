-- uses: daily_kpis, dau_by_version
WITH labelled AS (
    SELECT d, users, if(sum(users) OVER (PARTITION BY v) > 500, 'v' || v, 'older') AS label
    FROM dau_by_version
), labels AS (
    SELECT label FROM labelled UNION SELECT 'older'
), grid AS (
    SELECT d, unnest((SELECT list(label) FROM labels)) AS label
    FROM daily_kpis
)
SELECT d, label, coalesce(sum(users), 0)::BIGINT AS users
FROM grid LEFT JOIN labelled USING (d, label)
GROUP BY d, label
