SELECT *, count(*) OVER ticket AS copies
FROM fact_flight
WINDOW ticket AS (PARTITION BY record_id, if(record_id IS NULL, fact_key, NULL))
QUALIFY row_number() OVER (ticket ORDER BY fact_key) = 1
