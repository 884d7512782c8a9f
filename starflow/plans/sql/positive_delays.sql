-- with: labelled_facts
SELECT airline_name, origin, list(delay_min ORDER BY delay_min) AS delays
FROM labelled_facts
WHERE delay_min > 0 AND airline_code IS NOT NULL AND origin IS NOT NULL
GROUP BY ALL
