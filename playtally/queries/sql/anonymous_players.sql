-- uses: players
SELECT * EXCLUDE (step) FROM players
