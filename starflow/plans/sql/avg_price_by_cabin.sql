-- with: labelled_facts
-- The mean is rounded in integers, in units of 1e-12.
WITH sums AS (
    SELECT
        cabin_class,
        sum((price_usd::VARCHAR::DECIMAL(25, 12) * 1000000000000)::HUGEINT) AS units,
        count(price_usd)::HUGEINT * 10000000000 AS cent
    FROM labelled_facts
    WHERE cabin_class IS NOT NULL
    GROUP BY cabin_class
)
SELECT cabin_class, sign(units) * ((2 * abs(units) + cent) // nullif(2 * cent, 0)) / 100
    AS avg_price_usd
FROM sums
ORDER BY avg_price_usd DESC, cabin_class
