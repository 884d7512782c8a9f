-- with: labelled_facts
SELECT
    currency,
    round(sum(ticket_price::VARCHAR::DECIMAL(38, 12)), 2)::DOUBLE AS revenue,
    count(*) AS tickets
FROM labelled_facts
WHERE currency IS NOT NULL
GROUP BY currency
ORDER BY revenue DESC, currency
