-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
WITH rates AS (
    SELECT
        row_pos,
        upper(currency) AS currency,
        date_trunc('month', booking_datetime)::DATE AS month_start,
        ticket_price / ticket_price_usd_est AS implied_rate
    FROM tickets
    WHERE ticket_price > 0 AND ticket_price_usd_est > 0
)
SELECT *, median(implied_rate) OVER (PARTITION BY currency, month_start) AS median_rate
FROM rates
WHERE currency IS NOT NULL AND month_start IS NOT NULL
QUALIFY implied_rate > 2 * median_rate OR implied_rate < median_rate / 2
