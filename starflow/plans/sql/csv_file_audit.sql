-- with: feed_fields, file_lines
WITH headed AS (
    SELECT *, coalesce(max(fields) FILTER (row_no = 0) OVER (PARTITION BY feed, file_name), [])
        AS head
    FROM file_lines
    JOIN (SELECT feed, list(field_name) AS known FROM feed_fields GROUP BY feed) USING (feed)
)
SELECT
    feed,
    file_name,
    count(row_pos) AS data_rows,
    count(*) FILTER (row_no IS NULL) AS blank_lines,
    count(row_pos) FILTER (len(fields) < len(head)) AS short_rows,
    count(row_pos) FILTER (len(fields) > len(head)) AS long_rows,
    max(len([field FOR field IN known IF NOT list_contains(head, field)]))::INT AS absent_columns,
    max(len([field FOR field IN head IF NOT list_contains(known, field)]))::INT AS unknown_columns,
    min(row_pos) AS first_pos
FROM headed
GROUP BY feed, file_name
