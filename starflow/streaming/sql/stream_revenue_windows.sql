-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    upper(currency) AS currency,
    booking_datetime::DATE - days_before AS window_start,
    count(*) AS tickets,
    round(sum(ticket_price::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS revenue
FROM (SELECT *, unnest(range(7))::INT AS days_before FROM tickets)
WHERE currency IS NOT NULL AND booking_datetime IS NOT NULL
GROUP BY 1, 2
