-- with: labelled_facts
SELECT
    airline_name,
    calendar_date,
    count(*) AS open_tickets,
    round(coalesce(sum(exact_usd), 0), 2)::DOUBLE AS open_value_usd
FROM (
    SELECT *, unnest(range(booking_date, departure_date, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM labelled_facts
    WHERE airline_code IS NOT NULL
)
GROUP BY ALL
