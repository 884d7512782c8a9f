-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
WITH kept AS (
    SELECT
        row_pos, upper(airline_code) AS airline_code, departure_datetime, status, delay_min,
        upper(regexp_replace(flight_number, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$',
            '', 'g'))
            AS flight_number,
        upper(regexp_replace(seat, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
            AS seat
    FROM tickets
    WHERE record_id IS NOT NULL
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY record_id)
),
seated AS (
    SELECT *, count(*) OVER (PARTITION BY airline_code, flight_number, departure_datetime, seat)
        AS holders
    FROM kept
    WHERE airline_code IS NOT NULL AND flight_number IS NOT NULL AND departure_datetime IS NOT NULL
)
SELECT
    airline_code, flight_number, departure_datetime,
    count(*) AS tickets,
    upper(arg_max(status, row_pos)) AS status,
    max(delay_min) AS max_delay_min,
    count(DISTINCT seat) FILTER (holders > 1) AS seats_sold_twice
FROM seated
GROUP BY ALL
