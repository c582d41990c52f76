-- uses: ad_revenue_by_placement
SELECT row_number() OVER (ORDER BY rev DESC NULLS LAST, pl)::INTEGER AS rank, *,
    1000 * rev / imps AS ecpm
FROM ad_revenue_by_placement
QUALIFY rank <= 10
