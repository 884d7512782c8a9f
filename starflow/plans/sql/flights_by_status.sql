-- with: labelled_facts
SELECT status, count(*) AS flights
FROM labelled_facts
WHERE status IS NOT NULL
GROUP BY ALL
ORDER BY flights DESC, status
