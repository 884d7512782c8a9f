-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    delivered_on,
    count(*) FILTER (has_flight AND has_booking) AS paired,
    count(*) FILTER (has_flight) - paired AS flights_only,
    count(*) FILTER (has_booking) - paired AS bookings_only,
    count(*) FILTER (booking_datetime > departure_datetime) AS booked_after_departure,
    count(*) FILTER (delivered_on - departure_datetime::DATE > 7) AS late_tickets
FROM tickets
GROUP BY delivered_on
