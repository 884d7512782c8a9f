-- with: stored_members
SELECT
    member_key AS removed_key,
    min(member_key) OVER (PARTITION BY folded) AS kept_key,
    folded AS passenger_id,
    count(fact_key) AS facts_moved,
    (sum(count(fact_key)) OVER (PARTITION BY folded))::BIGINT AS facts_after
FROM stored_members LEFT JOIN fact_flight ON passenger_key = member_key
WHERE dim_name = 'passenger'
GROUP BY member_key, folded
QUALIFY removed_key <> kept_key
