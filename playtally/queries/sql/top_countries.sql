-- uses: country_stats
SELECT row_number() OVER (ORDER BY users DESC, country NULLS LAST)::INTEGER AS rank, *
FROM country_stats
QUALIFY rank <= 12
