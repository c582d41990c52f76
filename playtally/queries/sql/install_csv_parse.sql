WITH texts AS (
    SELECT pull_id, report,
        regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
            '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS lines,
        list_filter(lines, lambda line: line != '') AS records
    FROM install_pulls
), records AS (
    SELECT pull_id, report, generate_subscripts(records, 1) - 1 AS record_no,
        regexp_extract_all(unnest(records) || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM texts
), cells AS (
    SELECT pull_id, record_no, place,
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell) AS content
    FROM (SELECT *, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM records)
), headers AS (
    SELECT pull_id, content AS header, max(place) AS place
    FROM cells
    WHERE record_no = 0
    GROUP BY pull_id, header
), filled AS (
    SELECT pull_id, record_no, map(list(header), list(content)) AS under
    FROM cells JOIN headers USING (pull_id, place)
    WHERE content != ''
    GROUP BY pull_id, record_no
)
SELECT pull_id, report, record_no,
    coalesce(under['AppsFlyer ID'], under['appsflyer_id']) AS af_id,
    coalesce(under['Install Time'], under['install_time'], under['install_date']) AS install_time,
    coalesce(under['Media Source'], under['Media Source (pid)'], under['media_source']) AS media,
    coalesce(under['Campaign'], under['Campaign (c)'], under['campaign']) AS campaign
FROM records LEFT JOIN filled USING (pull_id, record_no)
WHERE record_no > 0
