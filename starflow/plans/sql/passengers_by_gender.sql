-- with: labelled_facts
SELECT gender, count(*) AS passengers
FROM labelled_facts
WHERE passenger_id IS NOT NULL
GROUP BY ALL
ORDER BY passengers DESC, gender
