-- with: labelled_facts
WITH points AS (
    SELECT
        cabin_class,
        ((departure_date - booking_date) // 7)::INT AS weeks_ahead,
        count(*) AS tickets,
        median(price_usd) AS median_price_usd
    FROM labelled_facts
    WHERE cabin_class IS NOT NULL AND booking_date <= departure_date
    GROUP BY ALL
)
SELECT
    points.*,
    sum(other.tickets) FILTER (other.weeks_ahead >= points.weeks_ahead) / sum(other.tickets)
        AS share_sold
FROM points JOIN points other USING (cabin_class)
GROUP BY ALL
