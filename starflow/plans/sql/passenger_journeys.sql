-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
WITH distinct_legs AS (
    SELECT DISTINCT
        upper(passenger_id) AS passenger_id, departure_datetime AS departs,
        arrival_datetime AS arrives, origin_airport, destination_airport
    FROM tickets
),
connections AS (
    SELECT
        *,
        row_number() OVER trip AS leg_no,
        origin_airport = lag(destination_airport) OVER trip
            AND epoch(departs) - epoch(lag(arrives) OVER trip) BETWEEN 0 AND 24 * 3600 AS connects
    FROM distinct_legs
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW trip AS (
        PARTITION BY passenger_id ORDER BY departs, arrives, origin_airport, destination_airport
    )
),
numbered AS (
    SELECT *, count(*) FILTER (connects IS NOT TRUE)
        OVER (PARTITION BY passenger_id ORDER BY leg_no)
        AS journey_no
    FROM connections
)
SELECT
    passenger_id,
    journey_no,
    arg_min(origin_airport, leg_no) AS origin,
    arg_max(destination_airport, leg_no) AS destination,
    arg_min(departs, leg_no) AS starts_at,
    arg_max(arrives, leg_no) AS ends_at,
    count(*) AS legs
FROM numbered
GROUP BY ALL
