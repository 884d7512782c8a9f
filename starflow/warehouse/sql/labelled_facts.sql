-- Every stored fact row with the values of the members that it names.
SELECT
    f.*,
    airline_code, airline_name, o.airport_code AS origin, d.airport_code AS destination,
    passenger_id, gender, age, nationality,
    dep.calendar_date AS departure_date,
    arr.calendar_date AS arrival_date,
    bkg.calendar_date AS booking_date,
    m_channel.member_value AS sales_channel,
    m_payment.member_value AS payment_method,
    m_status.member_value AS status,
    m_aircraft.member_value AS aircraft_type,
    m_cabin.member_value AS cabin_class,
    m_currency.member_value AS currency,
    upper(regexp_replace(status, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
        AS folded_status,
    price_usd::VARCHAR::DECIMAL(38, 12) AS exact_usd
FROM fact_flight f
LEFT JOIN dim_airline a ON a.airline_key = f.airline_key
LEFT JOIN dim_airport o ON o.airport_key = origin_airport_key
LEFT JOIN dim_airport d ON d.airport_key = destination_airport_key
LEFT JOIN dim_passenger p ON p.passenger_key = f.passenger_key
LEFT JOIN dim_date dep ON dep.date_key = departure_date_key
LEFT JOIN dim_date arr ON arr.date_key = arrival_date_key
LEFT JOIN dim_date bkg ON bkg.date_key = booking_date_key
LEFT JOIN dim_lookup m_channel
    ON m_channel.dim_name = 'channel' AND m_channel.member_key = channel_key
LEFT JOIN dim_lookup m_payment
    ON m_payment.dim_name = 'payment' AND m_payment.member_key = payment_key
LEFT JOIN dim_lookup m_status
    ON m_status.dim_name = 'status' AND m_status.member_key = status_key
LEFT JOIN dim_lookup m_aircraft
    ON m_aircraft.dim_name = 'aircraft' AND m_aircraft.member_key = aircraft_key
LEFT JOIN dim_lookup m_cabin
    ON m_cabin.dim_name = 'cabin' AND m_cabin.member_key = cabin_key
LEFT JOIN dim_lookup m_currency
    ON m_currency.dim_name = 'currency' AND m_currency.member_key = currency_key
