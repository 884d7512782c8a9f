-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: stored_members, sightings, members, new_facts
SELECT fact_key, record_id, passenger_key, price_usd, NULL::DATE AS delivered_on FROM fact_flight
UNION
SELECT
    fact_key + (SELECT coalesce(max(fact_key), 0) FROM fact_flight),
    record_id, passenger_key, price_usd, delivered_on
FROM new_facts
JOIN (
    SELECT row_number() OVER (ORDER BY row_pos) AS fact_key, delivered_on
    FROM tickets WHERE is_valid
) USING (fact_key)
WHERE delivered_on NOT IN (SELECT delivered_on FROM raw_tickets WHERE has_flight <> has_booking)
