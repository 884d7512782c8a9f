-- The airlines that a load adds.
SELECT member_key AS airline_key, airline_code, airline_name FROM members WHERE dim_name = 'airline'
