-- with: landed_tickets as raw_tickets, feed_fields, cells
WITH spelled AS (
    SELECT
        field_name, if(kind = 'gender', as_text, upper(stripped)) AS category, present,
        count(*) AS uses
    FROM cells
    WHERE as_text IS NOT NULL
        AND field_name NOT IN ('airline_code', 'flight_number', 'seat', 'passenger_id')
    GROUP BY ALL
)
SELECT
    field_name,
    category,
    sum(uses)::BIGINT AS frequency,
    count(*) AS spellings,
    first(present ORDER BY uses DESC, present) AS top_spelling
FROM spelled
GROUP BY ALL
ORDER BY field_name, frequency DESC, category
