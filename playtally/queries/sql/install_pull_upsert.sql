-- uses: install_records, install_reports_load
SELECT af_id, winner.install_date, winner.campaign,
    CASE WHEN loaded.campaign IS NULL THEN 'inserted'
        WHEN loaded.campaign = winner.campaign AND loaded.install_date = winner.install_date
            THEN 'unchanged'
        ELSE 'updated' END AS change
FROM install_records winner LEFT JOIN install_reports_load loaded USING (af_id)
WHERE flaw IS NULL
QUALIFY row_number() OVER (
    PARTITION BY af_id
    ORDER BY report = 'organic' DESC, pulled_at DESC NULLS LAST, pull_id DESC, record_no DESC,
        row_seq DESC
) = 1
