-- with: labelled_facts
-- The mean is rounded in integers, in units of 1e-12.
WITH sums AS (
    SELECT
        sales_channel,
        sum((bags_total::VARCHAR::DECIMAL(25, 12) * 1000000000000)::HUGEINT) AS units,
        count(bags_total)::HUGEINT * 10000000000 AS cent
    FROM labelled_facts
    WHERE sales_channel IS NOT NULL
    GROUP BY sales_channel
)
SELECT sales_channel, sign(units) * ((2 * abs(units) + cent) // nullif(2 * cent, 0)) / 100
    AS avg_bags
FROM sums
ORDER BY avg_bags DESC, sales_channel
