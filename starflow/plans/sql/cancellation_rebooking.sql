-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
WITH trips AS (
    SELECT * FROM (
        SELECT
            row_pos, upper(passenger_id) AS passenger_id, origin_airport, destination_airport,
            epoch(departure_datetime)::BIGINT AS departs, upper(status) AS status
        FROM tickets
    )
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT
    lost.row_pos,
    lost.passenger_id,
    later.row_pos AS rebooked_pos,
    (later.departs - lost.departs) // 60 AS wait_minutes
FROM trips lost
LEFT JOIN trips later
    ON later.passenger_id = lost.passenger_id
    AND later.origin_airport = lost.origin_airport
    AND later.destination_airport = lost.destination_airport
    AND later.departs > lost.departs
    AND later.departs <= lost.departs + 168 * 3600
    AND later.status <> 'CANCELLED'
WHERE lost.status = 'CANCELLED'
QUALIFY row_number() OVER (PARTITION BY lost.row_pos ORDER BY later.departs, later.row_pos) = 1
