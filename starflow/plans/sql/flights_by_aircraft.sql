-- with: labelled_facts
SELECT aircraft_type, count(*) AS flights
FROM labelled_facts
WHERE aircraft_type IS NOT NULL
GROUP BY ALL
ORDER BY flights DESC, aircraft_type
