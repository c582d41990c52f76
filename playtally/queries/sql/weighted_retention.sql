-- uses: mature_cohort_table
SELECT dd, count(cohort) AS cohorts, coalesce(sum(size), 0)::BIGINT AS users,
    coalesce(sum(size * CASE dd WHEN 1 THEN d1 WHEN 3 THEN d3 WHEN 7 THEN d7 ELSE d14 END)
        / sum(size), 0) AS pct
FROM (SELECT unnest([1, 3, 7, 14]) AS dd) LEFT JOIN mature_cohort_table ON age > dd
GROUP BY dd
