-- with: landed_tickets as raw_tickets, feed_fields, cells
WITH months AS (
    SELECT
        date_trunc('month', as_time)::DATE AS declared,
        date_trunc('month', coalesce(dashed_day_first, as_time))::DATE AS day_first
    FROM cells
    WHERE field_name = 'departure_datetime' AND as_time IS NOT NULL
)
SELECT
    month_start,
    count(*) FILTER (declared = month_start) AS declared_rows,
    count(*) FILTER (day_first = month_start) AS day_first_rows,
    count(*) FILTER (day_first <> month_start) AS moved_out,
    count(*) FILTER (declared <> month_start) AS moved_in
FROM (SELECT *, unnest(list_distinct([declared, day_first])) AS month_start FROM months)
GROUP BY month_start
