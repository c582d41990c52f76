-- Every stored and every downloaded install record, cleaned and judged.
-- uses: install_csv_parse
WITH raw AS (
    SELECT 'paid' AS report, row_seq, appsflyer_id AS af_id,
        coalesce(nullif(install_time, ''), install_date) AS install_time,
        coalesce(nullif(media_source_pid, ''), media_source) AS media,
        coalesce(nullif(campaign_c, ''), campaign) AS campaign
    FROM paid_installs
    UNION ALL BY NAME
    SELECT 'organic' AS report, row_seq, appsflyer_id AS af_id,
        coalesce(nullif(install_time, ''), install_date) AS install_time
    FROM organic_installs
    UNION ALL BY NAME
    SELECT install_csv_parse.*, pulled_at FROM install_csv_parse JOIN install_pulls USING (pull_id)
), stripped AS (
    SELECT report, row_seq, pull_id, pulled_at, record_no, left(install_time, 10) AS date_text,
        nullif(regexp_replace(COLUMNS('af_id|media|campaign'),
            '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '')
    FROM raw
)
SELECT report, row_seq, pull_id, pulled_at, record_no, af_id,
    CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
        THEN try_cast(date_text AS DATE) END AS install_date,
    CASE WHEN report = 'organic' OR media IS NULL OR lower(media) = 'organic' THEN 'Organic'
        ELSE coalesce(campaign, media) END AS campaign,
    CASE WHEN af_id IS NULL THEN 'no_id'
        WHEN install_date IS NULL THEN 'bad_date'
        WHEN install_date NOT BETWEEN '2026-06-29' AND '2026-08-01' THEN 'out_of_range' END AS flaw
FROM stripped
