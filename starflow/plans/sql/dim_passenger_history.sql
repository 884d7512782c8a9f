-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
WITH booked AS (
    SELECT
        upper(passenger_id) AS passenger_id, row_pos, passenger_gender AS gender,
        passenger_age AS age, passenger_nationality AS nationality,
        [passenger_gender, passenger_age::VARCHAR, passenger_nationality] AS attributes
    FROM tickets
    WHERE passenger_id IS NOT NULL
),
changes AS (
    SELECT *, attributes IS DISTINCT FROM lag(attributes)
        OVER (PARTITION BY passenger_id ORDER BY row_pos)
        AS is_change
    FROM booked
),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY passenger_id ORDER BY row_pos)
        AS version_no
    FROM changes
)
SELECT
    passenger_id, version_no, gender, age, nationality,
    min(row_pos) AS from_pos,
    lead(min(row_pos)) OVER (PARTITION BY passenger_id ORDER BY version_no) AS to_pos,
    count(*) AS bookings
FROM numbered
GROUP BY passenger_id, version_no, gender, age, nationality
