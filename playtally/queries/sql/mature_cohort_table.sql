-- uses: cohort_retention, export_window
SELECT cohort, size, age, if(age > 1, d1, NULL) AS d1, if(age > 3, d3, NULL) AS d3,
    if(age > 7, d7, NULL) AS d7, if(age > 14, d14, NULL) AS d14
FROM (
    SELECT *, ((SELECT last_day FROM export_window) - cohort)::INTEGER AS age FROM cohort_retention
)
WHERE size >= 50
