-- with: labelled_facts
SELECT destination, count(*) AS flights
FROM labelled_facts
WHERE destination IS NOT NULL
GROUP BY ALL
ORDER BY flights DESC, destination
LIMIT 5
