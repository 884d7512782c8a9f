-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- The passengers who booked a flight together. A ticket with a gap is a party of its own.
WITH booked AS (
    SELECT
        *,
        upper(regexp_replace(flight_number, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$',
            '', 'g'))
            || '|' || departure_datetime || '|' || booking_datetime AS party
    FROM tickets
    WHERE passenger_id IS NOT NULL
)
SELECT list(DISTINCT upper(passenger_id)) AS passengers
FROM booked
GROUP BY coalesce(party, row_pos::VARCHAR)
