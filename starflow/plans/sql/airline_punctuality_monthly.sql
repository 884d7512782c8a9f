-- with: labelled_facts
WITH months AS (
    SELECT
        airline_name,
        date_trunc('month', departure_date)::DATE AS month_start,
        count(*) AS tickets,
        count(*) FILTER (folded_status = 'ON_TIME') / count(*) AS on_time_share,
        count(*) FILTER (folded_status = 'CANCELLED') / count(*) AS cancelled_share,
        avg(delay_min) FILTER (delay_min > 0) AS avg_delay_min
    FROM labelled_facts
    WHERE airline_code IS NOT NULL AND departure_date IS NOT NULL AND status IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    months.*,
    (rank() OVER (PARTITION BY months.month_start ORDER BY months.on_time_share DESC))::INT
        AS month_rank,
    earlier.on_time_share AS previous_share
FROM months
LEFT JOIN months earlier
    ON earlier.airline_name IS NOT DISTINCT FROM months.airline_name
    AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
