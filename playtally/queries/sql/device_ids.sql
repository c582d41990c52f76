-- Each device's latest attribution ID, stripped; null if there is none.
-- uses: device_rollup
SELECT user_id,
    nullif(regexp_replace(af_id, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS af_id
FROM device_rollup
