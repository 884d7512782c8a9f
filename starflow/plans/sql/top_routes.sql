-- with: labelled_facts
SELECT origin, destination, count(*) AS flights
FROM labelled_facts
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY ALL
ORDER BY flights DESC, origin, destination
LIMIT 5
