-- Every archived line, split into unquoted fields. A header has row_no 0, a blank line none.
WITH lines AS (
    SELECT 'flights' AS feed, ',' AS sep, *, trim(line_text, ' ') = '' AS is_blank FROM flight_lines
    UNION ALL SELECT 'bookings', ';', *, trim(line_text, ' ') = '' FROM booking_lines
),
numbered AS (
    SELECT
        *,
        if(is_blank, NULL, row_number()
            OVER (PARTITION BY feed, file_name, is_blank ORDER BY line_id) - 1)
            AS row_no
    FROM lines
)
SELECT
    feed,
    file_name,
    row_no,
    if(row_no > 0, row_number()
        OVER (PARTITION BY feed, row_no > 0 ORDER BY file_name, line_id) - 1, NULL)
        AS row_pos,
    [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            if(row_no = 0, regexp_replace(line_text, '^\x{feff}', ''), line_text) || sep,
            '("(?:[^"]|"")*"|[^' || sep || ']*)' || sep,
            1
        )
    ] AS fields
FROM numbered
