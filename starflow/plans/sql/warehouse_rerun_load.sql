-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: no_members as stored_members, sightings, members, model_tables
WITH loaded AS (
    SELECT 'dim_' || dim_name AS table_name, 1 AS loaded_in FROM members
    UNION ALL SELECT 'fact_flight', unnest([1, 2]) FROM tickets WHERE is_valid
)
SELECT
    run_no,
    table_name,
    count(*) FILTER (loaded_in <= run_no) AS total_rows,
    count(*) FILTER (loaded_in = run_no) AS added_rows,
    nullif(total_rows, 0) AS max_key
FROM (SELECT table_name, unnest([1, 2]) AS run_no FROM model_tables)
LEFT JOIN loaded USING (table_name)
GROUP BY run_no, table_name
