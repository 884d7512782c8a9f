-- with: feed_fields, file_lines, file_cells, file_tickets as raw_tickets, cells, tickets
-- with: no_members as stored_members, sightings, members, new_facts
SELECT * FROM new_facts
