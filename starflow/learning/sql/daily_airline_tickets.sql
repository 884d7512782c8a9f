-- with: labelled_facts
SELECT airline_key, departure_date, count(*) AS tickets
FROM labelled_facts
WHERE airline_code IS NOT NULL AND departure_date IS NOT NULL
GROUP BY ALL
