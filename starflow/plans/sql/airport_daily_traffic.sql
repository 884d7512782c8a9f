-- with: labelled_facts
WITH movements AS (
    SELECT origin AS airport_code, departure_date AS calendar_date, TRUE AS leaves
    FROM labelled_facts
    UNION ALL SELECT destination, arrival_date, FALSE FROM labelled_facts
)
SELECT
    airport_code,
    calendar_date,
    count(*) FILTER (leaves) AS departures,
    count(*) FILTER (NOT leaves) AS arrivals,
    (sum(count(*)) OVER (
        PARTITION BY airport_code ORDER BY calendar_date RANGE INTERVAL 6 DAYS PRECEDING
    ))::BIGINT AS traffic_7d
FROM movements
WHERE airport_code IS NOT NULL AND calendar_date IS NOT NULL
GROUP BY airport_code, calendar_date
