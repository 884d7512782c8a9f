-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets
-- with: stored_members, sightings, members
WITH latest AS (
    SELECT
        dim_name,
        folded,
        arg_max(passenger_gender, row_pos) AS new_gender,
        arg_max(passenger_age, row_pos) AS new_age,
        arg_max(passenger_nationality, row_pos) AS new_nationality
    FROM sightings
    WHERE is_valid AND dim_name = 'passenger'
    GROUP BY ALL
),
targets AS (
    SELECT latest.*, min(member_key) AS passenger_key
    FROM latest JOIN stored_members USING (dim_name, folded)
    GROUP BY ALL
)
SELECT
    passenger_key,
    passenger_id,
    coalesce(new_gender, p.gender) AS gender,
    coalesce(new_age, p.age) AS age,
    coalesce(new_nationality, p.nationality) AS nationality,
    CASE
        WHEN coalesce(new_gender, p.gender) IS DISTINCT FROM p.gender
            OR coalesce(new_age, p.age) IS DISTINCT FROM p.age
            OR coalesce(new_nationality, p.nationality) IS DISTINCT FROM p.nationality
        THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM dim_passenger p LEFT JOIN targets USING (passenger_key)
UNION ALL
SELECT member_key, spelling, new_gender, new_age, new_nationality, 'inserted'
FROM members JOIN latest USING (dim_name, folded)
