-- with: stored_members, model_tables
WITH keyed AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY table_name, row_key) AS copies,
        count(DISTINCT row_key) OVER (PARTITION BY table_name, folded) AS row_keys
    FROM (
        SELECT 'dim_' || dim_name AS table_name, member_key AS row_key, folded FROM stored_members
        UNION ALL SELECT 'fact_flight', fact_key, record_id::VARCHAR FROM fact_flight
    )
)
SELECT
    table_name,
    count(copies) AS total_rows,
    count(copies) - count(row_key) AS null_keys,
    count(DISTINCT row_key) FILTER (copies > 1) AS repeated_keys,
    count(row_key) - count(DISTINCT row_key) AS surplus_rows,
    count(DISTINCT folded) FILTER (row_keys > 1) AS repeated_natural_keys,
    null_keys = 0 AND repeated_keys = 0 AS passed
FROM model_tables LEFT JOIN keyed USING (table_name)
GROUP BY table_name
