-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    delivered_on,
    count(*) AS tickets,
    count(*) FILTER (NOT is_valid) AS invalid_tickets,
    min(row_pos) FILTER (NOT is_valid) AS first_invalid_pos,
    invalid_tickets = 0 AS accepted,
    if(accepted, count(*), 0) AS facts_loaded
FROM tickets
GROUP BY delivered_on
