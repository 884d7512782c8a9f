-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT row_pos, row_number() OVER (ORDER BY row_pos) - 1 AS ticket_no, * EXCLUDE (row_pos)
FROM tickets
