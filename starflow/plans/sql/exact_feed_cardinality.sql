-- with: landed_tickets as raw_tickets, feed_fields, cells
WITH cleaned AS (
    SELECT feed, field_name, CASE
        WHEN kind = 'time' THEN as_time::VARCHAR
        WHEN kind = 'int' THEN as_int::VARCHAR
        WHEN kind = 'bigint' THEN as_bigint::VARCHAR
        WHEN kind IN ('number', 'price') THEN if(as_number = 0, '0', as_number::VARCHAR)
        WHEN kind = 'gender' THEN as_text
        ELSE upper(stripped)
    END AS compared
    FROM cells
)
SELECT feed, field_name, count(compared) AS filled_rows, count(DISTINCT compared) AS distinct_values
FROM cleaned
GROUP BY ALL
