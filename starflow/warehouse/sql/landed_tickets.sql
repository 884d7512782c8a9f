-- The raw flight and booking fields at each position of the landed feeds.
SELECT
    row_pos,
    coalesce(f.delivered_on, b.delivered_on) AS delivered_on,
    f.delivered_on IS NOT NULL AS has_flight,
    b.delivered_on IS NOT NULL AS has_booking,
    f.* EXCLUDE (row_pos, delivered_on),
    b.* EXCLUDE (row_pos, delivered_on)
FROM flight_feed f FULL JOIN booking_feed b USING (row_pos)
