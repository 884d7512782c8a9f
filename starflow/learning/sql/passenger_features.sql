-- with: labelled_facts
SELECT
    passenger_key,
    ln(count(*)) AS log_tickets,
    avg(ln(price_usd)) AS avg_log_price,
    avg(departure_date - booking_date) AS avg_lead_days,
    avg(bags_total) AS avg_bags
FROM labelled_facts
WHERE passenger_id IS NOT NULL
    AND booking_date <= departure_date
    AND price_usd > 0
    AND bags_total IS NOT NULL
GROUP BY passenger_key
