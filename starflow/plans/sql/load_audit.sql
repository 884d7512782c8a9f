-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets, stored_members, sightings, model_tables
WITH met AS (
    SELECT DISTINCT 'dim_' || dim_name AS table_name, folded, member_key IS NOT NULL AS is_stored
    FROM sightings LEFT JOIN stored_members USING (dim_name, folded)
    WHERE is_valid
    UNION ALL SELECT 'fact_flight', NULL, FALSE FROM tickets WHERE is_valid
)
SELECT table_name, count(is_stored) AS seen, count(*) FILTER (is_stored) AS reused, seen - reused
    AS added
FROM model_tables LEFT JOIN met USING (table_name)
GROUP BY table_name
