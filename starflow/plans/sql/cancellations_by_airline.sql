-- with: labelled_facts
SELECT airline_name, count(*) AS cancellations
FROM labelled_facts
WHERE airline_code IS NOT NULL AND folded_status = 'CANCELLED'
GROUP BY ALL
ORDER BY cancellations DESC, airline_name
