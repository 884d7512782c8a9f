-- with: stored_members, model_tables
WITH facts AS (
    SELECT 1 AS publication_no, * FROM fact_flight
    UNION ALL
    SELECT 2, * FROM fact_flight
    QUALIFY 1 = row_number() OVER (
        PARTITION BY record_id, if(record_id IS NULL, fact_key, NULL) ORDER BY fact_key
    )
),
published AS (
    SELECT publication_no, 'fact_flight' AS table_name, fact_key AS key FROM facts
    UNION ALL SELECT 1, 'dim_' || dim_name, member_key FROM stored_members
    UNION ALL SELECT 2, 'dim_' || dim_name, member_key FROM stored_members
    QUALIFY dim_name <> 'passenger'
        OR member_key = min(member_key) OVER (PARTITION BY dim_name, folded)
),
-- Merging passengers moves references, but does not change their number.
named AS (
    SELECT publication_no, member_key, string_split(key_column, '_')[-2] AS dim_name
    FROM facts UNPIVOT (member_key FOR key_column IN (
        airline_key, origin_airport_key, destination_airport_key, passenger_key,
        departure_date_key, arrival_date_key, booking_date_key, channel_key, payment_key,
        status_key, aircraft_key, cabin_key, currency_key
    ))
),
uses AS (
    SELECT publication_no, 'dim_' || dim_name AS table_name, count(*) AS uses
    FROM named SEMI JOIN stored_members USING (dim_name, member_key)
    GROUP BY ALL
)
SELECT
    publication_no, table_name,
    count(key) AS total_rows, count(DISTINCT key) AS distinct_keys, max(key) AS max_key,
    if(table_name = 'fact_flight', NULL, coalesce(min(uses), 0)) AS fact_references
FROM (SELECT unnest([1, 2]) AS publication_no, table_name FROM model_tables)
LEFT JOIN published USING (publication_no, table_name)
LEFT JOIN uses USING (publication_no, table_name)
GROUP BY publication_no, table_name
