-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets, labelled_facts
SELECT
    date_trunc('month', departure_date)::DATE AS month_start,
    upper(regexp_replace(code, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'))
        AS airline_code,
    count(*) FILTER (is_stored) AS stored_tickets,
    count(*) FILTER (NOT is_stored) AS new_tickets,
    round(sum(price_usd::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS revenue_usd
FROM (
    SELECT departure_date, airline_code AS code, price_usd, TRUE AS is_stored FROM labelled_facts
    UNION ALL
    SELECT departure_datetime::DATE, airline_code, ticket_price_usd_est, FALSE
    FROM tickets
    WHERE is_valid
)
WHERE departure_date IS NOT NULL
GROUP BY 1, 2
