-- with: labelled_facts
-- with: flights_by_airline, top_destinations, passengers_by_gender, flights_by_status
-- with: avg_delay_by_airline, revenue_by_currency, payment_method_usage, top_routes
-- with: flights_by_month, bookings_by_channel, avg_price_by_cabin, passengers_by_nationality
-- with: avg_bags_by_channel, cancellations_by_airline, flights_by_aircraft
SELECT
    report_name, place::INT AS place, label_1, label_2, value_1::DOUBLE AS value_1,
    value_2::DOUBLE AS value_2
FROM (
    SELECT 'flights_by_airline', airline_name, NULL, flights, NULL,
        row_number() OVER (ORDER BY flights DESC, airline_name)
    FROM flights_by_airline
    UNION ALL
    SELECT 'top_destinations', destination, NULL, flights, NULL,
        row_number() OVER (ORDER BY flights DESC, destination)
    FROM top_destinations
    UNION ALL
    SELECT 'passengers_by_gender', gender, NULL, passengers, NULL,
        row_number() OVER (ORDER BY passengers DESC, gender)
    FROM passengers_by_gender
    UNION ALL
    SELECT 'flights_by_status', status, NULL, flights, NULL,
        row_number() OVER (ORDER BY flights DESC, status)
    FROM flights_by_status
    UNION ALL
    SELECT 'avg_delay_by_airline', airline_name, NULL, avg_delay_min, NULL,
        row_number() OVER (ORDER BY avg_delay_min DESC, airline_name)
    FROM avg_delay_by_airline
    UNION ALL
    SELECT 'revenue_by_currency', currency, NULL, revenue, tickets,
        row_number() OVER (ORDER BY revenue DESC, currency)
    FROM revenue_by_currency
    UNION ALL
    SELECT 'payment_method_usage', payment_method, NULL, uses, NULL,
        row_number() OVER (ORDER BY uses DESC, payment_method)
    FROM payment_method_usage
    UNION ALL
    SELECT 'top_routes', origin, destination, flights, NULL,
        row_number() OVER (ORDER BY flights DESC, origin, destination)
    FROM top_routes
    UNION ALL
    SELECT 'flights_by_month', cal_year::VARCHAR, cal_month::VARCHAR, flights, NULL,
        row_number() OVER (ORDER BY cal_year, cal_month)
    FROM flights_by_month
    UNION ALL
    SELECT 'bookings_by_channel', sales_channel, NULL, bookings, NULL,
        row_number() OVER (ORDER BY bookings DESC, sales_channel)
    FROM bookings_by_channel
    UNION ALL
    SELECT 'avg_price_by_cabin', cabin_class, NULL, avg_price_usd, NULL,
        row_number() OVER (ORDER BY avg_price_usd DESC, cabin_class)
    FROM avg_price_by_cabin
    UNION ALL
    SELECT 'passengers_by_nationality', nationality, NULL, passengers, NULL,
        row_number() OVER (ORDER BY passengers DESC, nationality)
    FROM passengers_by_nationality
    UNION ALL
    SELECT 'avg_bags_by_channel', sales_channel, NULL, avg_bags, NULL,
        row_number() OVER (ORDER BY avg_bags DESC, sales_channel)
    FROM avg_bags_by_channel
    UNION ALL
    SELECT 'cancellations_by_airline', airline_name, NULL, cancellations, NULL,
        row_number() OVER (ORDER BY cancellations DESC, airline_name)
    FROM cancellations_by_airline
    UNION ALL
    SELECT 'flights_by_aircraft', aircraft_type, NULL, flights, NULL,
        row_number() OVER (ORDER BY flights DESC, aircraft_type)
    FROM flights_by_aircraft
) AS listed(report_name, label_1, label_2, value_1, value_2, place)
