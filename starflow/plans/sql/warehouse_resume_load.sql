-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    row_number() OVER (ORDER BY row_pos) + (SELECT coalesce(max(fact_key), 0) FROM fact_flight)
        AS fact_key,
    record_id,
    upper(passenger_id) AS passenger_id,
    origin_airport AS origin,
    departure_datetime::DATE AS departure_date
FROM tickets
WHERE is_valid
