-- with: landed_tickets as raw_tickets, feed_fields, cells
WITH times AS (
    SELECT
        row_pos,
        split_part(field_name, '_', 1) AS time_role,
        [slashed_day_first, dashed_day_first, slashed_month_first, dashed_month_first, year_first]
            AS readings
    FROM cells
    WHERE kind = 'time' AND present IS NOT NULL
)
SELECT
    row_pos,
    time_role,
    list_any_value(readings) AS parsed,
    if(parsed IS NULL, NULL, list_position(readings, parsed)) AS pattern_no
FROM times
