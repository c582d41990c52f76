-- The first entry of each key in each bag of each event, with its four readings.
-- uses: numbered_events
WITH entries AS (
    SELECT event_no, 'event_params' AS bag, unnest(event_params) AS entry,
        generate_subscripts(event_params, 1) AS place
    FROM numbered_events
    UNION ALL
    SELECT event_no, 'user_properties', unnest(user_properties),
        generate_subscripts(user_properties, 1)
    FROM numbered_events
), readings AS (
    SELECT event_no, bag, entry.key AS entry_key,
        entry.value.string_value AS as_text, entry.value.int_value AS as_integer,
        coalesce(entry.value.double_value, entry.value.float_value, as_integer) AS number,
        regexp_full_match(as_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AS is_numeric,
        coalesce(as_integer, entry.value.double_value,
            if(is_numeric, try_cast(trim(as_text) AS DOUBLE), NULL)) AS loose
    FROM entries
    WHERE entry.key IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY event_no, bag, entry.key)
)
SELECT event_no, bag, entry_key, as_text, as_integer,
    if(isfinite(number), number, NULL) AS as_number, if(isfinite(loose), loose, NULL) AS as_loose
FROM readings
