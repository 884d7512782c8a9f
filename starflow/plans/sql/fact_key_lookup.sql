-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets, stored_members, sightings
SELECT
    row_pos,
    min(member_key) FILTER (key_column = 'airline_key') AS airline_key,
    min(member_key) FILTER (key_column = 'origin_airport_key') AS origin_airport_key,
    min(member_key) FILTER (key_column = 'destination_airport_key') AS destination_airport_key,
    min(member_key) FILTER (key_column = 'passenger_key') AS passenger_key,
    min(member_key) FILTER (key_column = 'departure_date_key') AS departure_date_key,
    min(member_key) FILTER (key_column = 'arrival_date_key') AS arrival_date_key,
    min(member_key) FILTER (key_column = 'booking_date_key') AS booking_date_key,
    min(member_key) FILTER (key_column = 'channel_key') AS channel_key,
    min(member_key) FILTER (key_column = 'payment_key') AS payment_key,
    min(member_key) FILTER (key_column = 'status_key') AS status_key,
    min(member_key) FILTER (key_column = 'aircraft_key') AS aircraft_key,
    min(member_key) FILTER (key_column = 'cabin_key') AS cabin_key,
    min(member_key) FILTER (key_column = 'currency_key') AS currency_key,
    (count(key_column) FILTER (member_key IS NULL))::INT AS unresolved
FROM tickets
LEFT JOIN sightings USING (row_pos)
LEFT JOIN stored_members USING (dim_name, folded)
GROUP BY row_pos
