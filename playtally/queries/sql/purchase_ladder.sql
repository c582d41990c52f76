-- uses: purchase_extract
SELECT campaign, country, step AS nth, count(*) FILTER (nth = step) AS buyers,
    avg(amount) FILTER (nth = step) AS avg_value,
    100 * buyers / nullif(count(*) FILTER (nth = step - 1), 0) AS rate_from_previous
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM purchase_extract)
GROUP BY CUBE (campaign, country), step
