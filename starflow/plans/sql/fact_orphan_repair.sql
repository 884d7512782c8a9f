-- with: stored_members
WITH named AS (
    SELECT DISTINCT fact_key, key_column, member_key, string_split(key_column, '_')[-2] AS dim_name
    FROM fact_flight UNPIVOT INCLUDE NULLS (member_key FOR key_column IN (
        airline_key, origin_airport_key, destination_airport_key, passenger_key,
        departure_date_key, arrival_date_key, booking_date_key, channel_key, payment_key,
        status_key, aircraft_key, cabin_key, currency_key
    ))
),
checked AS (
    SELECT
        fact_key, key_column, members.member_key,
        (count(named.member_key) OVER fact - count(members.member_key) OVER fact)::INT
            AS keys_cleared
    FROM named LEFT JOIN stored_members members USING (dim_name, member_key)
    WINDOW fact AS (PARTITION BY fact_key)
)
SELECT * EXCLUDE (keys_cleared), keys_cleared
FROM checked PIVOT (min(member_key) FOR key_column IN (
    airline_key, origin_airport_key, destination_airport_key, passenger_key,
    departure_date_key, arrival_date_key, booking_date_key, channel_key, payment_key,
    status_key, aircraft_key, cabin_key, currency_key
))
