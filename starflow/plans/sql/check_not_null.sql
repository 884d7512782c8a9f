-- with: stored_values
SELECT
    table_name,
    column_name,
    count(row_key) AS total_rows,
    count(row_key) - count(stored_value) AS null_rows,
    min(row_key) FILTER (stored_value IS NULL) AS first_key
FROM stored_values
WHERE is_required
GROUP BY ALL
