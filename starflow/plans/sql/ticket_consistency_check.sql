-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
SELECT row_pos, rule_name, record_id
FROM tickets, LATERAL (VALUES
    ('cancelled_but_flown', upper(status) = 'CANCELLED' AND NOT (
        arrival_datetime IS NULL AND duration_min IS NULL AND delay_min IS NULL AND seat IS NULL
    )),
    ('flown_but_incomplete', upper(status) <> 'CANCELLED' AND (
        arrival_datetime IS NULL OR duration_min IS NULL OR delay_min IS NULL OR seat IS NULL
    )),
    ('arrival_before_departure', arrival_datetime < departure_datetime),
    ('booked_after_departure', booking_datetime > departure_datetime),
    ('checked_exceeds_total', bags_checked > bags_total)
) AS rules(rule_name, is_broken)
WHERE is_broken
