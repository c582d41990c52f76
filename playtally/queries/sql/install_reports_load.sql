-- uses: install_records
SELECT af_id, install_date, campaign
FROM install_records
WHERE flaw IS NULL AND pull_id IS NULL
QUALIFY row_number() OVER (PARTITION BY af_id ORDER BY report = 'organic' DESC, row_seq DESC) = 1
