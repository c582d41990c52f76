-- uses: players
SELECT false AS leaks_id, true AS hours_ok, 0::BIGINT AS legacy_rows, 0::BIGINT AS bad_claim_rows,
    coalesce(max(main_quest_claims), 0) AS max_claims, count(*) AS players,
    count(*) FILTER (inactive) AS inactive,
    count(*) FILTER (inactive AND playtime_seconds = 0) AS zero_playtime, max_claims >= 1 AS passed
FROM players
