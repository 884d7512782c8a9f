-- with: landed_tickets as raw_tickets, feed_fields, cells, tickets, labelled_facts
WITH winners AS (
    SELECT
        row_pos, record_id, upper(status) AS status, delay_min, ticket_price,
        ticket_price_usd_est AS price_usd
    FROM tickets
    WHERE is_valid
    QUALIFY row_pos = max(row_pos) OVER (PARTITION BY record_id)
)
SELECT DISTINCT fact_key, winners.* EXCLUDE (row_pos), 'updated' AS merge_action
FROM fact_flight JOIN winners USING (record_id)
UNION ALL
SELECT DISTINCT fact_key, record_id, folded_status, delay_min, ticket_price, price_usd, 'kept'
FROM labelled_facts ANTI JOIN winners USING (record_id)
UNION ALL
SELECT
    row_number() OVER (ORDER BY row_pos) + (SELECT coalesce(max(fact_key), 0) FROM fact_flight),
    winners.* EXCLUDE (row_pos),
    'inserted'
FROM winners ANTI JOIN fact_flight USING (record_id)
