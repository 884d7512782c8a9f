-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    row_pos, record_id, airline_code, airline_name, flight_number, origin_airport,
    destination_airport, departure_datetime, arrival_datetime, duration_min, status, delay_min,
    aircraft_type, cabin_class, seat
FROM tickets
WHERE has_flight
