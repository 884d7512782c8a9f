-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    upper(airline_code) AS airline_code,
    departure_datetime::DATE AS departure_date,
    count(*) AS tickets,
    count(*) FILTER (upper(status) = 'DELAYED') AS delayed,
    count(*) FILTER (upper(status) = 'CANCELLED') AS cancelled,
    avg(delay_min) FILTER (delay_min > 0) AS avg_delay_min,
    count(*) FILTER (delivered_on - departure_datetime::DATE > 7) AS late_rows
FROM tickets
WHERE airline_code IS NOT NULL AND departure_datetime IS NOT NULL
GROUP BY 1, 2
