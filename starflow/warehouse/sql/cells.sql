-- One row per raw ticket and field, with every reading of its text.
WITH texts AS (
    SELECT
        row_pos,
        feed_fields.*,
        if(feed = 'flights', has_flight, has_booking) AS in_feed,
        raw_value,
        CASE WHEN raw_value NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN raw_value END AS present,
        regexp_replace(present, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS stripped
    FROM raw_tickets UNPIVOT INCLUDE NULLS (
        raw_value FOR field_name IN (COLUMNS(* EXCLUDE (row_pos, delivered_on, has_flight,
            has_booking)))
    )
    JOIN feed_fields USING (field_name)
),
shapes AS (
    SELECT
        *,
        regexp_extract(
            if(kind = 'price', replace(stripped, ',', '.'), stripped),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS digits,
        CASE WHEN kind = 'time' AND stripped NOT LIKE '%0000%' AND regexp_full_match(
            stripped,
            '\d\d?/\d\d?/\d{4} \d\d?:\d\d|\d\d?-\d\d?-\d{4} \d\d?:\d\d [AaPp][Mm]'
                || '|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
        ) THEN stripped END AS time_text
    FROM texts
)
SELECT
    *,
    CASE
        WHEN kind = 'as is' THEN present
        WHEN kind = 'stripped' THEN stripped
        WHEN kind = 'gender' AND upper(stripped) = 'MASCULINO' THEN 'M'
        WHEN kind = 'gender' AND upper(stripped) = 'FEMENINO' THEN 'F'
        WHEN kind = 'gender' AND upper(stripped) = 'NOBINARIO' THEN 'X'
        WHEN kind IN ('folded', 'gender') THEN upper(stripped)
    END AS as_text,
    if(isfinite(try_cast(digits AS DOUBLE)), try_cast(digits AS DOUBLE), NULL) AS as_number,
    try_cast(trunc(as_number) AS INT) AS as_int,
    if(
        regexp_full_match(digits, '[+-]?\d+(\.\d*)?'),
        try_cast(split_part(digits, '.', 1) AS BIGINT),
        try_cast(trunc(as_number) AS BIGINT)
    ) AS as_bigint,
    try_strptime(time_text, '%d/%m/%Y %H:%M') AS slashed_day_first,
    try_strptime(time_text, '%m-%d-%Y %I:%M %p') AS dashed_month_first,
    try_strptime(time_text, '%m/%d/%Y %H:%M') AS slashed_month_first,
    try_strptime(time_text, '%d-%m-%Y %I:%M %p') AS dashed_day_first,
    try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS year_first,
    coalesce(
        slashed_day_first, dashed_month_first, slashed_month_first, dashed_day_first, year_first
    ) AS as_time,
    CASE
        WHEN present IS NULL AND field_name = 'record_id' THEN 'required'
        WHEN present IS NULL AND field_name = 'airline_name' AND row_pos IN (
            SELECT row_pos FROM texts WHERE field_name = 'airline_code' AND present IS NOT NULL
        ) THEN 'required'
        WHEN present IS NOT NULL AND is_strict
            AND (CASE kind WHEN 'int' THEN as_int WHEN 'bigint' THEN as_bigint ELSE as_number END)
                IS NULL THEN 'type'
        WHEN length(as_text) > width THEN 'length'
    END AS fault
FROM shapes
