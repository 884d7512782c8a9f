-- with: labelled_facts
-- The mean is rounded in integers, in units of 1e-12.
WITH sums AS (
    SELECT
        airline_name,
        sum((delay_min::VARCHAR::DECIMAL(25, 12) * 1000000000000)::HUGEINT) AS units,
        count(delay_min)::HUGEINT * 10000000000 AS cent
    FROM labelled_facts
    WHERE airline_code IS NOT NULL AND delay_min > 0
    GROUP BY airline_name
)
SELECT airline_name, sign(units) * ((2 * abs(units) + cent) // nullif(2 * cent, 0)) / 100
    AS avg_delay_min
FROM sums
ORDER BY avg_delay_min DESC, airline_name
