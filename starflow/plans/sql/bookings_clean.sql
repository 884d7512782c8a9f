-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT
    row_pos, passenger_id, passenger_gender, passenger_age, passenger_nationality,
    booking_datetime, sales_channel, payment_method, ticket_price, currency,
    ticket_price_usd_est, bags_total, bags_checked
FROM tickets
WHERE has_booking
