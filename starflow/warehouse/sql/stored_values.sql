-- Every value of the stored columns that are required or have a width.
WITH constraints(table_name, column_name, is_required, max_width) AS (VALUES
    ('dim_airline', 'airline_code', TRUE, 5),
    ('dim_airline', 'airline_name', TRUE, 100),
    ('dim_airport', 'airport_code', TRUE, 5),
    ('dim_passenger', 'passenger_id', TRUE, 50),
    ('dim_passenger', 'gender', FALSE, 2),
    ('dim_passenger', 'nationality', FALSE, 5),
    ('dim_date', 'calendar_date', TRUE, NULL),
    ('dim_channel', 'member_value', TRUE, 50),
    ('dim_payment', 'member_value', TRUE, 50),
    ('dim_status', 'member_value', TRUE, 20),
    ('dim_aircraft', 'member_value', TRUE, 20),
    ('dim_cabin', 'member_value', TRUE, 30),
    ('dim_currency', 'member_value', TRUE, 5),
    ('fact_flight', 'record_id', TRUE, NULL),
    ('fact_flight', 'flight_number', FALSE, 20),
    ('fact_flight', 'seat', FALSE, 10)
),
stored(table_name, column_name, row_key, stored_value) AS (
    SELECT 'dim_airline', 'airline_code', airline_key, airline_code FROM dim_airline
    UNION ALL SELECT 'dim_airline', 'airline_name', airline_key, airline_name FROM dim_airline
    UNION ALL SELECT 'dim_airport', 'airport_code', airport_key, airport_code FROM dim_airport
    UNION ALL SELECT 'dim_passenger', 'passenger_id', passenger_key, passenger_id FROM dim_passenger
    UNION ALL SELECT 'dim_passenger', 'gender', passenger_key, gender FROM dim_passenger
    UNION ALL SELECT 'dim_passenger', 'nationality', passenger_key, nationality FROM dim_passenger
    UNION ALL SELECT 'dim_date', 'calendar_date', date_key, calendar_date::VARCHAR FROM dim_date
    UNION ALL SELECT 'fact_flight', 'record_id', fact_key, record_id::VARCHAR FROM fact_flight
    UNION ALL SELECT 'fact_flight', 'flight_number', fact_key, flight_number FROM fact_flight
    UNION ALL SELECT 'fact_flight', 'seat', fact_key, seat FROM fact_flight
    UNION ALL SELECT 'dim_' || dim_name, 'member_value', member_key, member_value FROM dim_lookup
)
SELECT * FROM constraints LEFT JOIN stored USING (table_name, column_name)
