-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: stored_members, sightings, scheduled_members as members, new_facts
SELECT
    (SELECT coalesce(max(fact_key), 0) FROM fact_flight)
        + row_number() OVER (ORDER BY run_no, fact_key) AS fact_key,
    run_no,
    new_facts.* EXCLUDE (fact_key)
FROM new_facts
JOIN (
    SELECT
        row_number() OVER (ORDER BY row_pos) AS fact_key,
        if(delivered_on BETWEEN '2024-04-01' AND '2024-06-30', 1, 2) AS run_no
    FROM tickets WHERE is_valid
) USING (fact_key)
