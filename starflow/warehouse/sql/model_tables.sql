-- The names of the eleven model tables.
SELECT unnest([
    'dim_airline', 'dim_airport', 'dim_passenger', 'dim_date', 'dim_channel', 'dim_payment',
    'dim_status', 'dim_aircraft', 'dim_cabin', 'dim_currency', 'fact_flight'
]) AS table_name
