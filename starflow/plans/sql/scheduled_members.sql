-- The members that the scheduled runs add: first those of the second quarter, then the others.
WITH first_seen AS (
    SELECT *, if(delivered_on BETWEEN '2024-04-01' AND '2024-06-30', 1, 2) AS run_no
    FROM sightings ANTI JOIN stored_members USING (dim_name, folded)
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY dim_name, folded ORDER BY run_no, role_no, row_pos) = 1
)
SELECT
    *,
    coalesce(highest, 0)
        + row_number() OVER (PARTITION BY dim_name ORDER BY run_no, role_no, row_pos) AS member_key
FROM first_seen
LEFT JOIN (
    SELECT dim_name, max(member_key) AS highest FROM stored_members GROUP BY 1
) USING (dim_name)
