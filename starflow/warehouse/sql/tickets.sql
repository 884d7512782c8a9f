-- Every ticket with its fields cleaned.
SELECT row_pos, delivered_on, has_flight, has_booking, cleaned.* EXCLUDE (row_pos)
FROM raw_tickets JOIN (
    SELECT
        row_pos,
        count(fault) = 0 AS is_valid,
        max(as_bigint) FILTER (field_name = 'record_id') AS record_id,
        max(as_text) FILTER (field_name = 'airline_code') AS airline_code,
        max(as_text) FILTER (field_name = 'airline_name') AS airline_name,
        max(as_text) FILTER (field_name = 'flight_number') AS flight_number,
        max(as_text) FILTER (field_name = 'origin_airport') AS origin_airport,
        max(as_text) FILTER (field_name = 'destination_airport') AS destination_airport,
        max(as_time) FILTER (field_name = 'departure_datetime') AS departure_datetime,
        max(as_time) FILTER (field_name = 'arrival_datetime') AS arrival_datetime,
        max(as_number) FILTER (field_name = 'duration_min') AS duration_min,
        max(as_text) FILTER (field_name = 'status') AS status,
        max(as_number) FILTER (field_name = 'delay_min') AS delay_min,
        max(as_text) FILTER (field_name = 'aircraft_type') AS aircraft_type,
        max(as_text) FILTER (field_name = 'cabin_class') AS cabin_class,
        max(as_text) FILTER (field_name = 'seat') AS seat,
        max(as_text) FILTER (field_name = 'passenger_id') AS passenger_id,
        max(as_text) FILTER (field_name = 'passenger_gender') AS passenger_gender,
        max(as_int) FILTER (field_name = 'passenger_age') AS passenger_age,
        max(as_text) FILTER (field_name = 'passenger_nationality') AS passenger_nationality,
        max(as_time) FILTER (field_name = 'booking_datetime') AS booking_datetime,
        max(as_text) FILTER (field_name = 'sales_channel') AS sales_channel,
        max(as_text) FILTER (field_name = 'payment_method') AS payment_method,
        max(as_number) FILTER (field_name = 'ticket_price') AS ticket_price,
        max(as_text) FILTER (field_name = 'currency') AS currency,
        max(as_number) FILTER (field_name = 'ticket_price_usd_est') AS ticket_price_usd_est,
        max(as_int) FILTER (field_name = 'bags_total') AS bags_total,
        max(as_int) FILTER (field_name = 'bags_checked') AS bags_checked
    FROM cells
    GROUP BY row_pos
) AS cleaned USING (row_pos)
