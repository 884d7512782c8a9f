-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    row_pos, record_id, airline_code, origin_airport, destination_airport, departure_datetime,
    passenger_id, ticket_price, currency
FROM tickets
WHERE has_flight AND has_booking
