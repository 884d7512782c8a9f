-- with: stored_values
SELECT
    table_name,
    column_name,
    max_width,
    count(*) FILTER (length(stored_value) > max_width) AS too_long_rows,
    max(length(stored_value))::INT AS longest
FROM stored_values
WHERE max_width IS NOT NULL
GROUP BY ALL
