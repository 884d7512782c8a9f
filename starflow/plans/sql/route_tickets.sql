-- with: labelled_facts
SELECT origin, destination, count(*) AS tickets
FROM labelled_facts
WHERE origin <> destination
GROUP BY ALL
