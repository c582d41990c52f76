-- uses: matched_installs
WITH ranked AS (
    SELECT iap_revenue + ad_revenue AS total, row_number() OVER (ORDER BY total DESC) AS place,
        count(*) OVER () AS population, sum(total) OVER () AS everything
    FROM matched_installs
)
SELECT top_pct, count(*) AS installs, sum(total) AS revenue, min(total) AS cutoff,
    100 * revenue / nullif(max(everything), 0) AS share_pct
FROM (SELECT *, unnest([1, 5, 10, 25, 50, 100]) AS top_pct FROM ranked)
WHERE place <= ceil(top_pct * population / 100)
GROUP BY top_pct
