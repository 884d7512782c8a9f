-- The members of all ten stored dimensions.
SELECT
    *,
    upper(regexp_replace(spelling, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
        AS folded
FROM (
    SELECT 'airline' AS dim_name, airline_key AS member_key, airline_code AS spelling
    FROM dim_airline
    UNION ALL SELECT 'airport', airport_key, airport_code FROM dim_airport
    UNION ALL SELECT 'passenger', passenger_key, passenger_id FROM dim_passenger
    UNION ALL SELECT 'date', date_key, calendar_date::VARCHAR FROM dim_date
    UNION ALL SELECT dim_name, member_key, member_value FROM dim_lookup
)
