-- One fact per valid ticket, keyed from 1.
WITH all_members AS (
    SELECT dim_name, folded, member_key FROM stored_members
    UNION ALL SELECT dim_name, folded, member_key FROM members
),
foreign_keys AS (
    SELECT
        row_pos,
        min(member_key) FILTER (key_column = 'airline_key') AS airline_key,
        min(member_key) FILTER (key_column = 'origin_airport_key') AS origin_airport_key,
        min(member_key) FILTER (key_column = 'destination_airport_key') AS destination_airport_key,
        min(member_key) FILTER (key_column = 'passenger_key') AS passenger_key,
        min(member_key) FILTER (key_column = 'departure_date_key') AS departure_date_key,
        min(member_key) FILTER (key_column = 'arrival_date_key') AS arrival_date_key,
        min(member_key) FILTER (key_column = 'booking_date_key') AS booking_date_key,
        min(member_key) FILTER (key_column = 'channel_key') AS channel_key,
        min(member_key) FILTER (key_column = 'payment_key') AS payment_key,
        min(member_key) FILTER (key_column = 'status_key') AS status_key,
        min(member_key) FILTER (key_column = 'aircraft_key') AS aircraft_key,
        min(member_key) FILTER (key_column = 'cabin_key') AS cabin_key,
        min(member_key) FILTER (key_column = 'currency_key') AS currency_key
    FROM sightings JOIN all_members USING (dim_name, folded)
    GROUP BY row_pos
)
SELECT
    row_number() OVER (ORDER BY row_pos) AS fact_key,
    record_id, flight_number, seat, foreign_keys.* EXCLUDE (row_pos), duration_min, delay_min,
    ticket_price, ticket_price_usd_est AS price_usd, bags_total, bags_checked
FROM tickets LEFT JOIN foreign_keys USING (row_pos)
WHERE is_valid
