-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: stored_members, sightings, members, new_airlines
SELECT *, TRUE AS is_new FROM new_airlines
UNION ALL BY NAME SELECT *, FALSE AS is_new FROM dim_airline
