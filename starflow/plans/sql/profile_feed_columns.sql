-- with: landed_tickets as raw_tickets, feed_fields, cells
SELECT
    feed,
    field_name,
    count(*) FILTER (in_feed AND present IS NULL) AS missing_rows,
    count(DISTINCT present) AS distinct_values,
    count(as_number) FILTER (present NOT LIKE '%,%') AS numeric_rows,
    max(length(present))::INT AS longest,
    CASE
        WHEN count(present) = 0 THEN NULL
        WHEN bool_and(regexp_full_match(stripped, '[+-]?[0-9]{1,18}')) THEN 'bigint'
        WHEN numeric_rows = count(present) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM feed_fields LEFT JOIN cells USING (feed, field_name)
GROUP BY feed, field_name
