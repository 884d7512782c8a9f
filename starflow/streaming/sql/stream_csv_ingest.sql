-- with: feed_fields, file_lines, file_cells, file_tickets as raw_tickets, cells, tickets
SELECT
    file_name, record_id, airline_code, airline_name, flight_number, origin_airport,
    destination_airport, departure_datetime, arrival_datetime, duration_min, status, delay_min,
    aircraft_type, cabin_class, seat
FROM file_lines JOIN tickets USING (row_pos)
WHERE feed = 'flights'
