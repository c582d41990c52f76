-- uses: level_stats
SELECT lvl, starters, wins + losses AS attempts, losses,
    coalesce(100 * losses / nullif(attempts, 0), 0) AS loss_pct, avg_win_time
FROM level_stats
WHERE lvl >= 2
