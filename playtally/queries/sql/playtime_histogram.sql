-- uses: selected_players
SELECT filter_id, least(greatest(playtime_seconds, 0) // 10 * 10, 600) AS bin_start,
    if(bin_start = 600, '600s+', format('{}–{}s', bin_start, bin_start + 9)) AS time_bin,
    count(*) AS users, (2000 * users + gone) // (2 * gone) / 10 AS percent_of_inactive
FROM selected_players
WHERE inactive
GROUP BY filter_id, gone, bin_start
