-- with: labelled_facts
SELECT airline_name, count(*) AS flights
FROM labelled_facts
WHERE airline_code IS NOT NULL
GROUP BY ALL
ORDER BY flights DESC, airline_name
