-- with: labelled_facts
SELECT airline_name, grain, period_start::DATE AS period_start, count(DISTINCT passenger_key)
    AS passengers
FROM labelled_facts, LATERAL (VALUES
    ('month', date_trunc('month', departure_date)),
    ('year', date_trunc('year', departure_date)),
    ('all', NULL)
) AS periods(grain, period_start)
WHERE airline_code IS NOT NULL AND departure_date IS NOT NULL AND passenger_key IS NOT NULL
GROUP BY ALL
