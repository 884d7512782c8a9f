-- with: feed_fields, file_lines, file_cells, file_tickets as raw_tickets, cells
SELECT
    file_name,
    row_no,
    max(as_bigint) FILTER (field_name = 'record_id') AS record_id,
    max(present) FILTER (field_name = 'airline_code') AS airline_code,
    max(present) FILTER (field_name = 'airline_name') AS airline_name,
    max(present) FILTER (field_name = 'flight_number') AS flight_number,
    max(present) FILTER (field_name = 'origin_airport') AS origin_airport,
    max(present) FILTER (field_name = 'destination_airport') AS destination_airport,
    max(present) FILTER (field_name = 'departure_datetime') AS departure_datetime,
    max(present) FILTER (field_name = 'arrival_datetime') AS arrival_datetime,
    max(as_number) FILTER (field_name = 'duration_min') AS duration_min,
    max(present) FILTER (field_name = 'status') AS status,
    max(as_number) FILTER (field_name = 'delay_min') AS delay_min,
    max(present) FILTER (field_name = 'aircraft_type') AS aircraft_type,
    max(present) FILTER (field_name = 'cabin_class') AS cabin_class,
    max(present) FILTER (field_name = 'seat') AS seat
FROM file_lines JOIN cells USING (feed, row_pos)
WHERE feed = 'flights'
GROUP BY file_name, row_no
