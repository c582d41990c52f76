-- uses: install_ages
WITH points AS (
    SELECT campaign, ln(dd) AS x, count(*) FILTER (played) AS w, ln(nullif(w, 0) / count(*)) AS y
    FROM install_ages
    WHERE mature AND dd >= 1
    GROUP BY campaign, dd
), fits AS (
    -- Repeating a point by its weight turns the weighted fit into an ordinary one.
    SELECT campaign, count(DISTINCT x) AS points, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM (SELECT *, unnest(range(w)) FROM points)
    GROUP BY campaign
), curves AS (
    SELECT campaign, points,
        if(points >= 3, list_transform(range(1, 31), lambda t: least(1, exp(a) * pow(t, b))), NULL)
            AS shares
    FROM fits
)
SELECT campaign, installs, coalesce(points, 0)::INTEGER AS points, 100 * shares[1] AS d1_pct,
    100 * shares[30] AS d30_pct, 1 + list_sum(shares) AS active_days_30
FROM (SELECT campaign, count(DISTINCT af_id) AS installs FROM install_ages GROUP BY campaign)
LEFT JOIN curves USING (campaign)
