-- The raw flight and booking fields at each position of the files.
SELECT
    row_pos,
    NULL::DATE AS delivered_on,
    bool_or(feed = 'flights') AS has_flight,
    bool_or(feed = 'bookings') AS has_booking,
    max(raw_value) FILTER (field_name = 'record_id') AS record_id,
    max(raw_value) FILTER (field_name = 'airline_code') AS airline_code,
    max(raw_value) FILTER (field_name = 'airline_name') AS airline_name,
    max(raw_value) FILTER (field_name = 'flight_number') AS flight_number,
    max(raw_value) FILTER (field_name = 'origin_airport') AS origin_airport,
    max(raw_value) FILTER (field_name = 'destination_airport') AS destination_airport,
    max(raw_value) FILTER (field_name = 'departure_datetime') AS departure_datetime,
    max(raw_value) FILTER (field_name = 'arrival_datetime') AS arrival_datetime,
    max(raw_value) FILTER (field_name = 'duration_min') AS duration_min,
    max(raw_value) FILTER (field_name = 'status') AS status,
    max(raw_value) FILTER (field_name = 'delay_min') AS delay_min,
    max(raw_value) FILTER (field_name = 'aircraft_type') AS aircraft_type,
    max(raw_value) FILTER (field_name = 'cabin_class') AS cabin_class,
    max(raw_value) FILTER (field_name = 'seat') AS seat,
    max(raw_value) FILTER (field_name = 'passenger_id') AS passenger_id,
    max(raw_value) FILTER (field_name = 'passenger_gender') AS passenger_gender,
    max(raw_value) FILTER (field_name = 'passenger_age') AS passenger_age,
    max(raw_value) FILTER (field_name = 'passenger_nationality') AS passenger_nationality,
    max(raw_value) FILTER (field_name = 'booking_datetime') AS booking_datetime,
    max(raw_value) FILTER (field_name = 'sales_channel') AS sales_channel,
    max(raw_value) FILTER (field_name = 'payment_method') AS payment_method,
    max(raw_value) FILTER (field_name = 'ticket_price') AS ticket_price,
    max(raw_value) FILTER (field_name = 'currency') AS currency,
    max(raw_value) FILTER (field_name = 'ticket_price_usd_est') AS ticket_price_usd_est,
    max(raw_value) FILTER (field_name = 'bags_total') AS bags_total,
    max(raw_value) FILTER (field_name = 'bags_checked') AS bags_checked
FROM file_cells
GROUP BY row_pos
