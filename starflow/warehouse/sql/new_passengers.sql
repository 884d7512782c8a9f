-- The passengers that a load adds.
SELECT
    member_key AS passenger_key, passenger_id, passenger_gender AS gender, passenger_age AS age,
    passenger_nationality AS nationality
FROM members
WHERE dim_name = 'passenger'
