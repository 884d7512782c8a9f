-- with: labelled_facts
SELECT nationality, count(*) AS passengers
FROM labelled_facts
WHERE nationality IS NOT NULL
GROUP BY ALL
ORDER BY passengers DESC, nationality
