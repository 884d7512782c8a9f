-- with: landed_tickets as raw_tickets, feed_fields, cells
SELECT
    field_name,
    upper(stripped) AS key_value,
    count(*) AS key_rows,
    (sum(count(*)) OVER (PARTITION BY field_name))::BIGINT AS field_rows
FROM cells
WHERE present IS NOT NULL AND field_name IN (
    'passenger_id', 'flight_number', 'airline_code', 'origin_airport', 'destination_airport'
)
GROUP BY 1, 2
