-- with: labelled_facts
SELECT payment_method, count(*) AS uses
FROM labelled_facts
WHERE payment_method IS NOT NULL
GROUP BY ALL
ORDER BY uses DESC, payment_method
