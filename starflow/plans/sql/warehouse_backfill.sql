-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets, sightings
WITH first_seen AS (
    SELECT
        *,
        date_trunc('quarter', delivered_on)::DATE AS load_quarter,
        count(*) OVER (PARTITION BY dim_name, folded) AS uses
    FROM sightings
    WHERE is_valid
    QUALIFY 1 = row_number() OVER (PARTITION BY dim_name, folded ORDER BY load_quarter, role_no,
        row_pos)
)
SELECT
    dim_name,
    row_number() OVER (PARTITION BY dim_name ORDER BY load_quarter, role_no, row_pos) AS member_key,
    spelling AS natural_key,
    load_quarter,
    uses
FROM first_seen
