-- with: feed_fields, file_lines, file_cells, file_tickets as raw_tickets, cells
SELECT
    file_name,
    row_no,
    max(present) FILTER (field_name = 'passenger_id') AS passenger_id,
    max(present) FILTER (field_name = 'passenger_gender') AS passenger_gender,
    max(as_number) FILTER (field_name = 'passenger_age') AS passenger_age,
    max(present) FILTER (field_name = 'passenger_nationality') AS passenger_nationality,
    max(present) FILTER (field_name = 'booking_datetime') AS booking_datetime,
    max(present) FILTER (field_name = 'sales_channel') AS sales_channel,
    max(present) FILTER (field_name = 'payment_method') AS payment_method,
    max(present) FILTER (field_name = 'ticket_price') AS ticket_price,
    max(present) FILTER (field_name = 'currency') AS currency,
    max(as_number) FILTER (field_name = 'ticket_price_usd_est') AS ticket_price_usd_est,
    max(as_number) FILTER (field_name = 'bags_total') AS bags_total,
    max(as_number) FILTER (field_name = 'bags_checked') AS bags_checked
FROM file_lines JOIN cells USING (feed, row_pos)
WHERE feed = 'bookings'
GROUP BY file_name, row_no
