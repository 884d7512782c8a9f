-- with: labelled_facts
WITH favourites AS (
    SELECT passenger_key, airline_name AS favourite_airline
    FROM labelled_facts
    WHERE airline_name IS NOT NULL
    GROUP BY passenger_key, airline_name
    QUALIFY row_number() OVER (PARTITION BY passenger_key ORDER BY count(*) DESC, airline_name) = 1
),
spending AS (
    SELECT
        passenger_key,
        count(fact_key) AS tickets,
        round(coalesce(sum(exact_usd), 0), 2)::DOUBLE AS revenue_usd,
        min(departure_date) AS first_departure,
        max(departure_date) AS last_departure
    FROM dim_passenger LEFT JOIN labelled_facts USING (passenger_key)
    GROUP BY passenger_key
)
SELECT *, rank() OVER (ORDER BY revenue_usd DESC) AS value_rank
FROM spending LEFT JOIN favourites USING (passenger_key)
