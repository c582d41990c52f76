-- uses: level_difficulty, players
SELECT lvl, attempts, loss_pct, count(max_level) AS reached,
    count(*) FILTER (inactive AND max_level = lvl) AS stopped,
    count(*) FILTER (inactive AND max_level = lvl AND last_custom_event = 'level_lose')
        AS stopped_after_loss,
    100 * stopped / nullif(reached, 0) AS exit_pct
FROM level_difficulty LEFT JOIN players ON max_level >= lvl
GROUP BY lvl, attempts, loss_pct
