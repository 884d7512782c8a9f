-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: stored_members, sightings, members, new_facts
SELECT * REPLACE (fact_key + (SELECT coalesce(max(fact_key), 0) FROM fact_flight) AS fact_key)
FROM new_facts
