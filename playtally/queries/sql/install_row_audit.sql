-- uses: install_records
SELECT report, row_seq, af_id,
    coalesce(flaw, if(row_number() OVER rivals = 1, 'kept', 'replaced')) AS outcome,
    flaw IS NULL AND (install_date != first(install_date) OVER rivals
        OR campaign != first(campaign) OVER rivals) AS conflict
FROM install_records
WHERE pull_id IS NULL
WINDOW rivals AS (PARTITION BY af_id, flaw ORDER BY report = 'organic' DESC, row_seq DESC)
