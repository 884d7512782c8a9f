-- The 26 feed fields, with how each is read and what limits it.
SELECT * FROM (VALUES
    ('flights', 'record_id', 'bigint', NULL, TRUE),
    ('flights', 'airline_code', 'stripped', 5, FALSE),
    ('flights', 'airline_name', 'folded', 100, FALSE),
    ('flights', 'flight_number', 'as is', 20, FALSE),
    ('flights', 'origin_airport', 'folded', 5, FALSE),
    ('flights', 'destination_airport', 'folded', 5, FALSE),
    ('flights', 'departure_datetime', 'time', NULL, FALSE),
    ('flights', 'arrival_datetime', 'time', NULL, FALSE),
    ('flights', 'duration_min', 'number', NULL, FALSE),
    ('flights', 'status', 'stripped', 20, FALSE),
    ('flights', 'delay_min', 'number', NULL, FALSE),
    ('flights', 'aircraft_type', 'stripped', 20, FALSE),
    ('flights', 'cabin_class', 'stripped', 30, FALSE),
    ('flights', 'seat', 'as is', 10, FALSE),
    ('bookings', 'passenger_id', 'stripped', 50, FALSE),
    ('bookings', 'passenger_gender', 'gender', 2, FALSE),
    ('bookings', 'passenger_age', 'int', NULL, FALSE),
    ('bookings', 'passenger_nationality', 'as is', 5, FALSE),
    ('bookings', 'booking_datetime', 'time', NULL, FALSE),
    ('bookings', 'sales_channel', 'stripped', 50, FALSE),
    ('bookings', 'payment_method', 'stripped', 50, FALSE),
    ('bookings', 'ticket_price', 'price', NULL, FALSE),
    ('bookings', 'currency', 'stripped', 5, FALSE),
    ('bookings', 'ticket_price_usd_est', 'number', NULL, TRUE),
    ('bookings', 'bags_total', 'int', NULL, TRUE),
    ('bookings', 'bags_checked', 'int', NULL, TRUE)
) AS fields(feed, field_name, kind, width, is_strict)
