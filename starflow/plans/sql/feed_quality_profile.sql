-- with: landed_tickets as raw_tickets, feed_fields, cells
SELECT 'rows' AS metric, 'flights' AS subject, count(*) AS amount FROM flight_feed
UNION ALL SELECT 'rows', 'bookings', count(*) FROM booking_feed
UNION ALL SELECT 'rows', 'tickets', count(*) FROM raw_tickets
UNION ALL SELECT 'columns', coalesce(feed, 'tickets'), count(*)
FROM feed_fields GROUP BY ROLLUP (feed)
UNION ALL
SELECT 'distinct', field_name, count(DISTINCT as_text)
FROM feed_fields LEFT JOIN cells USING (field_name)
WHERE field_name IN ('airline_name', 'origin_airport', 'destination_airport')
GROUP BY field_name
UNION ALL
SELECT 'nulls', field_name, count(*) FILTER (in_feed AND CASE
    WHEN cells.kind = 'time' THEN as_time IS NULL
    WHEN cells.kind = 'int' THEN as_int IS NULL
    WHEN cells.kind IN ('number', 'price') THEN as_number IS NULL
    ELSE as_text IS NULL
END)
FROM feed_fields LEFT JOIN cells USING (field_name)
WHERE field_name IN (
    'departure_datetime', 'arrival_datetime', 'duration_min', 'delay_min', 'seat', 'passenger_age',
    'passenger_nationality', 'booking_datetime', 'sales_channel', 'ticket_price'
)
GROUP BY field_name
UNION ALL
SELECT 'gender', as_text, count(*) FROM cells WHERE kind = 'gender'
    AND as_text IS NOT NULL GROUP BY 2
