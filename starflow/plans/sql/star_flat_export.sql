-- with: labelled_facts
SELECT DISTINCT
    fact_key, record_id, flight_number, seat, airline_code, airline_name, origin, destination,
    passenger_id, gender, age, nationality, departure_date, arrival_date, booking_date,
    sales_channel, payment_method, status, aircraft_type, cabin_class, currency, duration_min,
    delay_min, ticket_price, price_usd, bags_total, bags_checked
FROM labelled_facts
