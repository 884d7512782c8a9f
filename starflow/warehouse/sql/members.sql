-- The members that the valid tickets add, each with the fields of its first ticket.
WITH first_seen AS (
    SELECT * FROM sightings ANTI JOIN stored_members USING (dim_name, folded)
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY dim_name, folded ORDER BY role_no, row_pos) = 1
)
SELECT
    *,
    coalesce(highest, 0) + row_number() OVER (PARTITION BY dim_name ORDER BY role_no, row_pos)
        AS member_key
FROM first_seen
LEFT JOIN (SELECT dim_name, max(member_key) AS highest
FROM stored_members GROUP BY 1) USING (dim_name)
