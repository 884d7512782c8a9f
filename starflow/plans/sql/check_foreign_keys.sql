-- with: stored_members
WITH named AS (
    SELECT fact_key, key_column, member_key, string_split(key_column, '_')[-2] AS dim_name
    FROM fact_flight UNPIVOT (member_key FOR key_column IN (
        airline_key, origin_airport_key, destination_airport_key, passenger_key,
        departure_date_key, arrival_date_key, booking_date_key, channel_key, payment_key,
        status_key, aircraft_key, cabin_key, currency_key
    ))
)
SELECT key_column, member_key AS orphan_key, count(*) AS fact_rows, min(fact_key) AS first_fact_key
FROM named ANTI JOIN stored_members USING (dim_name, member_key)
GROUP BY ALL
