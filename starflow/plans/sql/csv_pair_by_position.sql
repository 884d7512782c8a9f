-- with: feed_fields, file_lines, file_cells, file_tickets as raw_tickets, cells
SELECT *
FROM (SELECT row_pos, field_name, present FROM cells)
PIVOT (max(present) FOR field_name IN (
    'record_id', 'airline_code', 'airline_name', 'flight_number', 'origin_airport',
    'destination_airport', 'departure_datetime', 'arrival_datetime', 'duration_min', 'status',
    'delay_min', 'aircraft_type', 'cabin_class', 'seat', 'passenger_id', 'passenger_gender',
    'passenger_age', 'passenger_nationality', 'booking_datetime', 'sales_channel',
    'payment_method', 'ticket_price', 'currency', 'ticket_price_usd_est', 'bags_total',
    'bags_checked'
))
