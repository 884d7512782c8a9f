-- with: labelled_facts
SELECT
    airline_name,
    (row_number() OVER (PARTITION BY airline_name ORDER BY count(*) DESC, origin, destination))::INT
        AS place,
    origin,
    destination,
    count(*) AS tickets,
    count(*) / sum(count(*)) OVER (PARTITION BY airline_name) AS ticket_share,
    round(sum(exact_usd), 2)::DOUBLE AS revenue_usd
FROM labelled_facts
WHERE airline_code IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
GROUP BY airline_name, origin, destination
QUALIFY place <= 5
