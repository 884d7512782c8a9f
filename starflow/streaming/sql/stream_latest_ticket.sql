-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    record_id, row_pos AS last_pos, upper(status) AS status, departure_datetime, delay_min,
    count(*) OVER ticket AS times_seen,
    min(delivered_on) OVER ticket AS first_delivered_on
FROM tickets
WHERE record_id IS NOT NULL
WINDOW ticket AS (PARTITION BY record_id)
QUALIFY row_pos = max(row_pos) OVER ticket
